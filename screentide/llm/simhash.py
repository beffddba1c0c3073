"""Near-duplicate text detection using a meet-in-the-middle search over SimHash fingerprints.

Two fingerprints within Hamming distance `radius` are both within half that radius of a midpoint.
Each distinct fingerprint therefore emits all such variants, and shuffling by variant co-locates
the pair. There are no hot keys: fingerprints are deduplicated first, and the number of
fingerprints per variant is bounded by the number of variants per fingerprint.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr
from xxhash import xxh64_intdigest

from screentide.functions.expressions import named, quoted
from screentide.llm.arrays import iter_text_bytes
from screentide.llm.components import find_connected_components
from screentide.llm.tasks import arrow_column, unwrap_row_struct
from screentide.operators.combining import join_lookup
from screentide.operators.ordering import top_n_per_group
from screentide.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# The maximum count that fits in a byte, so one 64-bit addition can update eight bit counters.
_VOTES_PER_BYTE = 255
_SHINGLES_PER_BATCH = 256 * _VOTES_PER_BYTE


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        lanes = bits.view(np.uint64).reshape(-1, FINGERPRINT_BITS // 8)
        lane_sums = np.add.reduceat(lanes, np.arange(0, len(lanes), _VOTES_PER_BYTE))
        bit_counts += lane_sums.view(np.uint8).sum(axis=0)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in iter_text_bytes(texts)
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's SimHash, setting each bit that is set in over half its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` words forms a single shingle. Nulls and texts without words hash to zero.
    """
    return arrow_column(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text_column
    )


def _bit_flip_masks(max_bits: int) -> Column:
    """Return an array of all masks with at most `max_bits` bits set."""
    bit_sets = (
        bits
        for count in range(max_bits + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return expr(f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})")


def build_fingerprint_edges(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Build (source, target) edges that transitively connect all fingerprints within `radius` bits.

    Fingerprints that share a variant are paired only with the one nearest to that variant, and no
    edge exceeds the radius. If the variant is the midpoint of a matching pair, the nearest
    fingerprint is within the radius of both, so connectivity is preserved.
    """
    nearest_expr = (
        "first(target) OVER (PARTITION BY variant ORDER BY bit_count(flip), flip)"
    )
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .select(
            "fingerprint", explode(_bit_flip_masks((radius + 1) // 2)).alias("flip")
        )
        .selectExpr("fingerprint ^ flip AS variant", "flip")
        .repartition("variant")
        .selectExpr("*", "variant ^ flip AS target")
        .selectExpr(f"{nearest_expr} AS source", "target")
        .where(f"bit_count(source ^ target) BETWEEN 1 AND {radius}")
        .distinct()
    )


def _assign_components(
    documents: DataFrame,
    key_expr: str,
    text_column: str,
    shingle_words: int,
    radius: int,
):
    """Return the `key`, `fingerprint` and connected `component` of each document."""
    fingerprints = materialize(
        documents.select(
            *named(key=key_expr),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    components = find_connected_components(
        materialize(build_fingerprint_edges(fingerprints, radius))
    )
    return join_lookup(
        fingerprints, components.toDF("fingerprint", "component"), ["fingerprint"]
    ).selectExpr("key", "fingerprint", "coalesce(component, fingerprint) AS component")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are connected components, with edges between fingerprints at most `radius` bits apart.
    Null and empty texts have fingerprint zero and are matched like any other text. Duplicate rows
    are preserved. `component_id` is null only if every id in the group is null.
    """
    assignments = _assign_components(
        documents, quoted(id_column), text_column, shingle_words, radius
    )
    groups = assignments.groupBy("component").agg(
        *named(first_id="min(key)", members="count(*)")
    )
    component_ids = materialize(groups.where("members > 1").drop("members"))
    return join_lookup(assignments, component_ids, ["component"]).selectExpr(
        f"key AS {quoted(id_column)}",
        "fingerprint",
        "coalesce(first_id, key) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` group.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash, then row hash.
    """
    quoted_id = quoted(id_column)
    quoted_text = quoted(text_column)
    key_expr = f"struct({quoted_id} IS NULL AS unnamed, {quoted_id} AS id, xxhash64({quoted_text}) AS content)"
    assignments = _assign_components(
        documents, key_expr, text_column, shingle_words, radius
    )
    min_keys = materialize(
        assignments.groupBy("component").agg(*named(key="min(key)")).select("key")
    )
    keyed = documents.selectExpr("struct(*) AS row", f"{key_expr} AS key")
    deduplicated = top_n_per_group(keyed, ["key"], "xxhash64(string(row))", 1)
    return unwrap_row_struct(deduplicated.join(min_keys.hint("merge"), "key", "semi"))
