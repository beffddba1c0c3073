"""Test the subspace similarity join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from screentide.equivalents import get_equivalent_sql
from screentide.llm import embedding_dedup
from screentide.llm.embedding_dedup import group_similar_embeddings
from screentide.llm.queries import embedding_duplicates
from tests.comparing import assert_matches_sql, make_df
from tests.llm.samples import to_multiset, brute_force_components, min_non_null

SCHEMA = "vec_id long, embedding array<double>, label int"


def _generate_clusters(dimensions: int, first_id: int) -> list[tuple]:
    """Generate noisy clusters with many pairs just above or below the similarity threshold."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((6, dimensions))[
        rng.choice(6, 240, p=[0.5, *[0.1] * 5])
    ]
    noise = rng.standard_normal(centroids.shape) * rng.uniform(0.1, 0.45, (240, 1))
    vectors = (centroids + noise) * rng.uniform(0.01, 100, (240, 1))
    return [
        (first_id + row, vector.tolist(), row % 2) for row, vector in enumerate(vectors)
    ]


EDGE_CASE_VECTORS = [
    *(
        (-1 - row, vector, 0)
        for row, vector in enumerate(2 * [None, [], [0.0, 0.0], [1.0, None]])
    ),
    *(
        (-20 - row, [1.0, value], 0)
        for row, value in enumerate(2 * [math.nan, math.inf])
    ),
    (-30, [1.0, 1.0], None),
    (-31, [1.0, 1.0], None),
    (-32, [1.0, 1.0], 0),
    (-32, [1.0, 1.0], 0),
    (None, [1e200, 1.1e200], 0),
    (None, [-1.0, 0.0], 0),
    (-33, [1.0, 1.0], 1),
    (-34, [2.0], 0),
    (-35, [3.0], 0),
]


def _brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    normalized = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]

    def is_similar(i: int, j: int) -> bool:
        if i == j or normalized[i] is None or normalized[j] is None:
            return False
        comparable = rows[i][2] == rows[j][2] and len(normalized[i]) == len(
            normalized[j]
        )
        return bool(comparable and normalized[i] @ normalized[j] >= threshold)

    component_ids = [
        min_non_null(rows[i][0] for i in component)
        for component in brute_force_components(len(rows), is_similar)
    ]
    degrees = [
        sum(is_similar(i, j) for j in range(len(rows))) for i in range(len(rows))
    ]
    return [
        (row[0], n, min_id, row[0] == min_id)
        for row, n, min_id in zip(rows, degrees, component_ids)
    ]


@pytest.mark.parametrize(
    ("threshold", "plan"),
    [
        (0.93, {"tile_values": 24 * 64, "grid_axes": 2}),
        (0.93, {"tile_values": 24 * 64, "grid_axes": 0}),
        (0.985, {}),
    ],
)
def test_counts_each_similar_pair_exactly_once(spark, threshold, plan):
    rows = [
        *_generate_clusters(64, 0),
        *_generate_clusters(11, 1000),
        *EDGE_CASE_VECTORS,
    ]
    df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )
    result = group_similar_embeddings(df, threshold, **plan)
    expected = _brute_force_dedup(rows, threshold)
    assert sum(degree for _, degree, _, _ in expected) > 20
    assert to_multiset(result) == to_multiset(expected)


def _assert_matches_brute_force(
    spark, vectors: np.ndarray, threshold: float, **plan
) -> None:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    ids = component_ids = np.arange(len(normalized))
    while not np.array_equal(
        component_ids,
        min_ids := np.where(adjacency, component_ids, len(ids)).min(axis=1),
    ):
        component_ids = min_ids[min_ids]
    df = make_df(
        spark, [(row, vector, 0) for row, vector in enumerate(vectors.tolist())], SCHEMA
    )
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    expected = list(zip(*(column.tolist() for column in columns)))
    assert to_multiset(group_similar_embeddings(df, threshold, **plan)) == to_multiset(
        expected
    )


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the number of rows that each join in the test shuffles into tiles."""
    counts = []
    original_tiles = embedding_dedup._Layout.tiles

    def spy_on_tiles(layout):
        counts.append(original_tiles(layout).count())
        assert counts[-1] == layout.shuffled_rows
        return original_tiles(layout)

    monkeypatch.setattr(embedding_dedup._Layout, "tiles", spy_on_tiles)
    return counts


def test_split_tiles_preserve_all_pairs_and_are_shared_across_blocks(
    spark, shuffled_rows
):
    rng = np.random.default_rng(1)
    # Skew the data so that a third of the vectors cluster around one centroid.
    centroids = rng.standard_normal((600, 64))[rng.integers(-300, 600, 2400).clip(0)]
    noise = rng.standard_normal(centroids.shape) * rng.uniform(0.1, 0.45, (2400, 1))
    _assert_matches_brute_force(spark, centroids + noise, 0.93, tile_values=1200 * 64)
    assert shuffled_rows == [2 * 2400]


def test_uses_grid_partitioning_when_it_shuffles_fewer_rows(spark, shuffled_rows):
    vectors = np.random.default_rng(2).standard_normal((800, 2))
    _assert_matches_brute_force(spark, vectors, 0.9999, blocks=1, tile_values=20 * 2)
    assert shuffled_rows[0] < 800 * 40 / 5


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(
        make_df(spark, [], SCHEMA), label_column=None
    ).isEmpty()


def test_query_matches_equivalent_sql(spark, small_dir):
    sql = get_equivalent_sql("embedding_duplicates")
    assert_matches_sql(embedding_duplicates(spark, small_dir), sql, small_dir)
