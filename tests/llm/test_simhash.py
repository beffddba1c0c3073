"""Tests for SimHash fingerprints and groups against a brute-force, all-pairs Python reference."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from screentide.llm.queries import simhash_groups
from screentide.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.comparing import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    brute_force_components,
    generate_text,
    min_non_null,
)

# Each text extends the previous one, so the first and last are only connected transitively.
DRIFTING_DOCUMENTS = [
    (500 - step, generate_text(900, 7) + " " + generate_text(300, 8)[: 9 * step])
    for step in range(80)
]
ROWS = [*EDGE_CASE_DOCUMENTS, (20, "two words"), *DRIFTING_DOCUMENTS]


def _fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _group_by_hamming_distance(fingerprints: list[int], radius: int) -> list[set[int]]:
    return brute_force_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )


@pytest.fixture(scope="module")
def prints() -> list[int]:
    return [_fingerprint(text) for _, text in ROWS]


def test_simhash_groups_match_brute_force(spark, tmp_path, prints):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    groups = _group_by_hamming_distance(prints, 2)
    assert any(
        (prints[a] ^ prints[b]).bit_count() > 2 for a, g in enumerate(groups) for b in g
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_non_null(ROWS[i][0] for i in group))
        for (doc_id, _), fingerprint, group in zip(ROWS, prints, groups)
    ]
    assert to_multiset(simhash_groups(spark, str(tmp_path))) == to_multiset(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_connect_all_pairs_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = list(
        {rng.getrandbits(6) << 58 | rng.getrandbits(8) for _ in range(50)}
    )
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edge_rows = build_fingerprint_edges(
        make_df(spark, signed_rows, "fingerprint long"), radius
    ).collect()
    edges = {frozenset(node % 2**64 for node in edge) for edge in edge_rows}
    components = brute_force_components(
        len(fingerprints), lambda a, b: {fingerprints[a], fingerprints[b]} in edges
    )
    assert components == _group_by_hamming_distance(fingerprints, radius)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, prints):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    groups = set(map(frozenset, _group_by_hamming_distance(prints, 2)))
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (min_non_null(ROWS[i][0] for i in g),) for g in groups
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
