"""Tests for the array helpers and connected components against pure Python references."""

import random
from array import array
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from screentide.llm import arrays
from screentide.llm.components import find_connected_components, find_local_components
from screentide.llm.word_cache import WordCache
from tests.comparing import make_df
from tests.llm.samples import brute_force_components

PAIRS = st.lists(st.tuples(st.integers(-3, 12), st.integers(-3, 12)), max_size=40)


@given(PAIRS)
@settings(database=None, deadline=None)
def test_find_first_occurrences_handles_hash_collisions(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T.copy()
    expected = [rows.index(row) for row in rows]
    assert arrays.find_first_occurrences(*columns).tolist() == expected
    with patch.object(arrays, "scramble", lambda *_: np.zeros(len(rows), np.uint64)):
        assert arrays.find_first_occurrences(*columns).tolist() == expected


@given(PAIRS)
@settings(database=None, deadline=None)
def test_local_components_are_labelled_by_min_node(edges):
    nodes, labels = find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    symmetric_edges = {*edges, *(edge[::-1] for edge in edges)}
    components = brute_force_components(
        len(nodes), lambda i, j: (nodes[i], nodes[j]) in symmetric_edges
    )
    assert labels.tolist() == [nodes[min(component)] for component in components]


def test_slice_batch_covers_all_rows_and_splits_after_oversized_row():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "d", ""]})
    assert [len(chunk) for chunk in arrays.slice_batch(batch, "text", 10)] == [3, 2]
    assert not list(arrays.slice_batch(batch[:0], "text", 10))


@given(st.lists(st.lists(st.none() | st.text("ab\0 .", max_size=40)), max_size=6))
@settings(database=None, deadline=None)
def test_word_cache_handles_slot_collisions(batches):
    cache = WordCache(
        lambda words: [array("i", list(w)).tobytes() for w in words], True, slots=5
    )
    for texts in batches:
        expected = [list((text or "").encode()) for text in texts]
        assert cache.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_long_chains_and_stars_are_contracted_over_multiple_passes(spark):
    chain = random.Random(0).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 60)),
        (5000, 5001),
    ]
    labels_df = find_connected_components(
        make_df(spark, edges, "source long, target long"), links_per_task=30
    )
    members = {}
    for node, component in labels_df.collect():
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=len) == [
        {5000, 5001},
        set(range(-59, 0)),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())
