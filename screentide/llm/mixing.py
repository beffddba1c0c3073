"""Resample sources to target weights using pivotal dependent rounding.

A source's target gives all its documents the same expected copy count, e.g. 1.4. Sampling each
independently would add random error to the total. Instead, word mass is transferred between two
documents at a time, in a random direction that preserves both expectations, until one has an
integer copy count (Deville and Tillé, "Unequal probability sampling without replacement
through a splitting method", 1998). The other, the pivot, is paired with the next document.

Each source is hash-partitioned into bounded-size leaves. Each leaf ends with at most one fractional
document, and these are combined in a reduction tree. Only the last is rounded on its own, to the
nearest integer, so a source misses its target by at most half the size of one document.

A large document tends to stay fractional when paired with small ones and would usually be last. To
avoid this, it is rounded against the combined remainder of its leaf once that remainder is only
just large enough to absorb the adjustment.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from screentide.functions.expressions import literal, named, quoted
from screentide.llm.tasks import Batches, map_batches, unwrap_row_struct
from screentide.llm.text import word_count
from screentide.operators.combining import join_lookup, union_by_name
from screentide.operators.ordering import with_running_total, with_range_blocks
from screentide.workspace import materialize

# Weights keyed by source name, or a sequence assigned to sources round-robin.
Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 2048

# Rounding stays pairwise while a leaf's remainder can absorb this multiple of the pivot's size.
_SAFETY_MARGIN = 4


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("At least one weight is needed, and none may be negative.")
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN source <=> {literal(name)} THEN {weights[name]}D" for name in weights
        )
        return sources.selectExpr("*", f"CASE {' '.join(cases)} ELSE 0D END AS weight")
    order = ["unnamed", "source"]
    blocks = with_range_blocks(
        sources.selectExpr("*", "source IS NULL AS unnamed"), order
    )
    weight_literals = ", ".join(f"{weight}D" for weight in weights)
    return with_running_total(
        blocks, "1", "place", order=order, block="block"
    ).selectExpr(
        *sources.columns,
        f"array({weight_literals})[int((place - 1) % {len(weights)})] AS weight",
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float = 1.0, most_copies: int = 3
) -> DataFrame:
    """Add `weight` and `target` columns for each `source`, given its `source_size`.

    Allocates `share` of the total size in proportion to the weights. Targets are capped at
    `most_copies` times the source's size, and the excess is redistributed among the other sources
    until none exceeds its cap.
    """
    sources = materialize(_assign_weights(sources, weights))
    cap = f"double(source_size) * {most_copies}"
    scale = 0.0
    while True:
        capped = f"{cap} < weight * {scale!r}D"
        remaining = f"{share}D * sum(source_size) - sum(if({capped}, {cap}, 0))"
        row = sources.selectExpr(
            f"try_divide({remaining}, sum(if({capped}, 0, weight)))"
        ).first()
        if row[0] is None or row[0] <= scale:
            return sources.selectExpr(
                "*", f"least({cap}, weight * {scale!r}D) AS target"
            )
        scale = row[0]


def _transfer_copies(
    donor: float, donor_size: int, receiver: float, receiver_size: int
) -> tuple[float, float]:
    """Transfer word mass until one copy count is an integer, and return both counts."""
    surplus = donor % 1 * donor_size
    capacity = -receiver % 1 * receiver_size
    if surplus < capacity:
        return math.floor(donor), min(
            receiver + surplus / receiver_size, math.ceil(receiver)
        )
    return max(donor - capacity / donor_size, math.floor(donor)), math.ceil(receiver)


def pivotal_round_pair(
    left: float, left_size: int, right: float, right_size: int, draw: float
):
    """Round one of two fractional copy counts, preserving their combined word count.

    If `draw` is uniform on [0, 1), the expected value of each count is unchanged.
    """
    gain = min(-left % 1 * left_size, right % 1 * right_size)
    loss = min(left % 1 * left_size, -right % 1 * right_size)
    if draw * (gain + loss) < gain:
        return _transfer_copies(left, left_size, right, right_size)
    return _transfer_copies(right, right_size, left, left_size)[::-1]


@dataclass
class _LeafRemainder:
    """The total size and shared copy count of a leaf's unprocessed documents."""

    size: int = 0
    copies: float | None = None

    def release(self, planned_copies: float, size: int) -> float:
        """Remove the next document from the remainder and return its copy count."""
        if not self.size:
            return planned_copies
        self.size -= size
        self.copies = planned_copies if self.copies is None else self.copies
        return self.copies

    def settle(self, copies: float, size: int, draw: float) -> float:
        """Return the pivot's copy count, rounded against the whole remainder if slack is low."""
        slack = self.size and min(self.copies % 1, -self.copies % 1) * self.size
        if 0 < slack < _SAFETY_MARGIN * size:
            copies, self.copies = pivotal_round_pair(
                copies, size, self.copies, self.size, draw
            )
        return copies


def _round_within_nodes(batches: Batches) -> Batches:
    """Apply pivotal rounding to rows sorted by node, buffering only the fractional pivot row.

    Each leaf starts with a header row that carries its `leaf_size` and is not a document.
    """
    buffered = []
    node = None
    remainder = _LeafRemainder()
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        copies = rows["copies"].to_pylist()
        sizes = rows["size"].to_pylist()
        records = batch.select(
            ["source", "node", "leaf_size", "draw", "second_draw"]
        ).to_pylist()
        offset = len(rows) - len(batch)
        pivot = 0 if offset else None
        for index, record in enumerate(records, offset):
            if node != (record_node := (record["source"], record["node"])):
                node = record_node
                pivot = None
                remainder = _LeafRemainder(record["leaf_size"] or 0)
            if not sizes[index]:
                continue
            copies[index] = remainder.release(copies[index], sizes[index])
            if copies[index] % 1 and pivot is not None:
                pair = copies[pivot], sizes[pivot], copies[index], sizes[index]
                copies[pivot], copies[index] = pivotal_round_pair(*pair, record["draw"])
                pivot = pivot if copies[pivot] % 1 else None
            pivot = index if copies[index] % 1 else pivot
            if pivot is not None:
                copies[pivot] = remainder.settle(
                    copies[pivot], sizes[pivot], record["second_draw"]
                )
                pivot = pivot if copies[pivot] % 1 else None
        copies_index = rows.schema.get_field_index("copies")
        rows = rows.set_column(
            copies_index, rows.field(copies_index), pa.array(copies, pa.float64())
        )
        pivot = len(rows) if pivot is None else pivot
        buffered = rows[pivot : pivot + 1].to_batches()
        yield from rows[:pivot].to_batches()
        yield from rows[pivot + 1 :].to_batches()
    yield from buffered


def _uniform_draw_sql(level: int, draw_index: int) -> str:
    return f"shiftrightunsigned(xxhash64(lot, {level}, {draw_index}), 11) / {float(1 << 53)}D"


def _round_in_tree(rows: DataFrame, node_count: int, fan_in: int) -> DataFrame:
    """Round `copies` to integers, starting in each leaf `node` and passing fractional rows up."""
    completed_levels = []
    while True:
        level = len(completed_levels)
        ordered = (
            rows.repartition("source", "node")
            # Process large documents first so that small ones can absorb their rounding error.
            .sortWithinPartitions(
                "source",
                "node",
                *named(large="-size", lot="lot", tie="xxhash64(string(row))"),
            ).select(
                "*",
                *named(
                    draw=_uniform_draw_sql(level, 0),
                    second_draw=_uniform_draw_sql(level, 1),
                ),
            )
        )
        rounded = map_batches(ordered, _round_within_nodes, ordered.schema)
        rows = materialize(rounded.where("leaf_size IS NULL").select(rows.columns))
        if node_count <= 1:
            break
        completed_levels.append(rows.where("copies % 1 = 0"))
        rows = rows.where("copies % 1 != 0").withColumn(
            "node", *named(node=f"node DIV {fan_in}")
        )
        node_count = math.ceil(node_count / fan_in)
    return union_by_name([*completed_levels, rows]).withColumn(
        "copies", *named(copies="floor(copies + 0.5)")
    )


def _assign_leaf_nodes(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Join the source columns, then add a seeded hash `lot` and the leaf `node` derived from it."""
    return join_lookup(rows, sources, ["source"], nulls_match=True).selectExpr(
        "*", f"xxhash64({seed}, id, size) AS lot", "pmod(lot, leaves) AS node"
    )


def _plan_copies(
    rows: DataFrame,
    weights: Weights,
    share: float,
    most_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to rows of (row, id, source, size)."""
    if fan_in < 2:
        raise ValueError("A reduction tree joins at least two nodes at a time.")
    leaf_counts = materialize(
        rows.groupBy("source").agg(*named(leaves=f"ceil(count(*) / {fan_in})"))
    )
    by_leaf = _assign_leaf_nodes(rows, leaf_counts, seed).groupBy(
        "source", "leaves", "node"
    )
    leaf_sizes = materialize(by_leaf.agg(*named(leaf_size="sum(size)")))
    source_sizes = leaf_sizes.groupBy("source", "leaves").agg(
        *named(source_size="sum(leaf_size)")
    )
    sources = compute_source_targets(source_sizes, weights, share, most_copies)
    expected_copies = _assign_leaf_nodes(rows, sources, seed).selectExpr(
        *("row", "source", "size", "source_size", "target", "lot", "node"),
        f"if(size = 0, 0D, least(target / source_size, {most_copies})) AS copies",
    )
    # Leaf header rows have a null size, so they sort before the documents.
    with_headers = expected_copies.unionByName(
        leaf_sizes.drop("leaves"), allowMissingColumns=True
    )
    max_leaves = leaf_counts.selectExpr("coalesce(max(leaves), 1)").first()[0]
    return _round_in_tree(with_headers, max_leaves, fan_in)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_copies: int = 3,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each document's ID, source, `size` in words, `source_size`, `target` and `copies`.

    A sequence of `weights` is assigned round-robin to sources in code point order, nulls last.
    With a mapping, unlisted sources get zero weight. The plan depends on the rows and the `seed`,
    not on row order or partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and gets no copies. Rows
    with null or duplicate IDs are treated as separate documents.
    """
    doc_id = quoted(id_column)
    source = quoted(source_column)
    rows = documents.select(
        *named(row=f"struct({doc_id}, {source})", id=doc_id, source=source),
        word_count(text_column).alias("size"),
    )
    planned = _plan_copies(materialize(rows), weights, share, most_copies, seed, fan_in)
    return unwrap_row_struct(
        planned,
        size="size",
        source_size="source_size",
        target="target",
        copies="copies",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_copies: int = 3,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Repeat each document, with all its columns, according to its `plan_mix` copy count."""
    rows = documents.select(
        *named(row="struct(*)", id=quoted(id_column), source=quoted(source_column)),
        word_count(text_column).alias("size"),
    )
    planned = _plan_copies(rows, weights, share, most_copies, seed, fan_in)
    return unwrap_row_struct(
        planned.selectExpr("row", "explode(array_repeat(0, int(copies)))")
    )
