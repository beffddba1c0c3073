"""Test distributed operators against global windows, standard joins and brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from screentide.operators.combining import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from screentide.operators.graph import connected_components, page_rank
from screentide.operators.itemsets import find_frequent_itemsets
from screentide.operators.ordering import (
    cumulative_counts,
    with_running_total,
    with_trailing_mean,
    with_range_blocks,
)
from screentide.operators.overlap import Audiences, shared_users
from screentide.operators.regression import fixed_effects_slope
from tests.comparing import assert_rows, make_df


@pytest.fixture(scope="module")
def blocks(spark):
    """Shuffled rows in blocks of varying size, including a null block key and null values."""
    rng = random.Random(1)
    block_sizes = {None: 3, 1: 1, 2: 1, 3: 30, 4: 4, 6: 5, 7: 2, 8: 8, 9: 9}
    rows = [
        (block, position, rng.choice([None, rng.random()]))
        for block, size in block_sizes.items()
        for position in range(size)
    ]
    rng.shuffle(rows)
    return make_df(spark, rows, "day int, place int, x double")


@pytest.mark.parametrize("width", [1, 2, 5, 12])
def test_trailing_mean_matches_global_window(blocks, width):
    expected_df = blocks.selectExpr(
        "*", f"avg(x) OVER (ORDER BY day, place ROWS {width - 1} PRECEDING)"
    )
    order_cols = ["day", "place"]
    actual_df = with_trailing_mean(
        blocks, "x", "mean", order=order_cols, block="day", width=width
    )
    assert_rows(actual_df, expected_df.collect())


def test_row_numbers_over_range_blocks_match_global_window(blocks, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitioned_df = with_range_blocks(blocks, ["day", "place"])
    assert partitioned_df.where("day = 3").select("block").distinct().count() > 1
    numbered_df = with_running_total(
        partitioned_df, "1", "number", order=["day", "place"], block="block"
    )
    expected_df = blocks.selectExpr(
        "day", "place", "row_number() OVER (ORDER BY day, place)"
    )
    assert_rows(numbered_df.select("day", "place", "number"), expected_df.collect())


def test_cumulative_counts_handle_block_boundaries_and_negative_values(spark):
    values = [-9000, -1, -1, 0, 4095, 4096, 4096, 10**12]
    df = make_df(
        spark,
        [(group, x) for group in ("a", None) for x in values],
        "g string, x bigint",
    )
    expected = [
        (group, x, values.count(x), sum(other <= x for other in values), len(values))
        for group in ("a", None)
        for x in set(values)
    ]
    counts_df = cumulative_counts(df, "x", ["g"])
    assert_rows(counts_df.select("g", "x", "ties", "up_to", "out_of"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_broadcast_and_salted_lookup_joins_match_standard_join(spark, configure, how):
    skewed_rows = [("hot", 1)] * 50 + [("cold", 2), ("none", 3), (None, 4)]
    df = make_df(spark, skewed_rows, "k string, x int")
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "k string, y int"
    )
    expected_df = df.join(lookup_df, "k", how)
    assert fits_broadcast(lookup_df)
    assert_rows(join_lookup(df, lookup_df, ["k"], how), expected_df)
    configure(BROADCAST_LIMIT_SETTING, "1")
    assert not fits_broadcast(lookup_df)
    assert_rows(join_lookup(df.repartition(5), lookup_df, ["k"], how), expected_df)


def _generate_baskets(
    seed: int, basket_sizes: list[int], num_apps: int
) -> list[list[str]]:
    rng = random.Random(seed)
    app_names = [f"app{i:02d}" for i in range(num_apps)]
    return [sorted(rng.sample(app_names, size)) for size in basket_sizes]


def _make_audiences(spark, baskets: list[list[str]]) -> Audiences:
    rows = [(user, app) for user, basket in enumerate(baskets) for app in basket]
    dirty_rows = [(None, "app00"), (0, None), rows[0]]
    return Audiences.of(
        make_df(spark, rows + dirty_rows, "user_id bigint, application string")
    )


@pytest.mark.parametrize("at_least, wide_users", [(1, 2), (3, 1), (3, 6)])
def test_shared_user_counts_are_exact_with_large_baskets(spark, at_least, wide_users):
    baskets = _generate_baskets(wide_users, [1, 2, 3, 4] * 30 + [12] * wide_users, 24)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= at_least]
    assert_rows(
        shared_users(_make_audiences(spark, baskets), at_least, tile_size=4), expected
    )


def test_shared_users_avoids_pair_explosion(spark):
    # User -1 has every application, so generating their pairs would produce five billion rows.
    user_apps_df = spark.range(100_000).selectExpr(
        "explode(array(-1, id DIV 2, 100000 + id DIV 2)) AS user_id",
        "string(id) AS application",
    )
    pairs_df = shared_users(Audiences.of(user_apps_df), at_least=3)
    assert_rows(pairs_df.groupBy("shared_users").count(), [(3, 50_000)])


def test_frequent_itemsets_match_brute_force(spark):
    baskets = _generate_baskets(3, [1, 3, 5, 6, 7] * 6, 8)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 8)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert_rows(find_frequent_itemsets(_make_audiences(spark, baskets), 5), expected)


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = [f"c{i}" for i in random.Random(2).sample(range(1000), 200)]
    star = ["hub", *(f"s{i}" for i in range(50))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star),
        ("x", "y"),
        ("y", "x"),
    ]
    labels = connected_components(
        make_df(spark, edges, "source string, target string")
    ).collect()
    components = {
        frozenset(row.node for row in labels if row.component == component)
        for component in {row.component for row in labels}
    }
    assert components == {frozenset(chain), frozenset(star), frozenset("xy")}
    assert len(labels) == len(chain) + len(star) + 2


@pytest.mark.parametrize("edges_per_shard", [2, 1000])
def test_page_rank_matches_exact_stationary_distribution(spark, edges_per_shard):
    # A hub, two dangling nodes, and a closed cycle on which plain power iteration converges slowly.
    edges = [(0, target, target) for target in range(1, 7)] + [
        (1, 0, 5),
        (2, 1, 1),
        (7, 0, 2),
    ]
    edges += [(5, 6, 1), (6, 5, 3)]
    transition_matrix = np.zeros((8, 8))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(8) - 0.85 * transition_matrix.T, np.full(8, 0.15 / 8)
    )
    rows = [(f"n{source}", f"n{target}", weight) for source, target, weight in edges]
    edges_df = make_df(spark, rows, "source string, target string, weight bigint")
    scores_df = page_rank(edges_df, edges_per_shard=edges_per_shard)
    assert_rows(
        scores_df, [(f"n{node}", score) for node, score in enumerate(expected_scores)]
    )


def test_fixed_effects_match_ols_with_dummy_variables(spark):
    rng = np.random.default_rng(4)
    user, app, hour = (rng.integers(0, cardinality, 600) for cardinality in (12, 3, 5))
    x = rng.poisson(1 + user / 3 + hour)
    y = 4 * x + 30 * user + 11 * app * (user % 2) + 25 * hour + rng.normal(0, 5, 600)
    dummies = np.c_[np.eye(36)[user * 3 + app], np.eye(5)[hour]]
    x_resid, y_resid = (
        values - dummies @ np.linalg.lstsq(dummies, values)[0] for values in (x, y)
    )
    slope = x_resid @ y_resid / (x_resid @ x_resid)
    cluster_scores = np.bincount(user, x_resid * (y_resid - slope * x_resid))
    std_error = np.sqrt(12 / 11 * cluster_scores @ cluster_scores) / (x_resid @ x_resid)
    naive_slope = np.polyfit(x, y, 1)[0]
    assert abs(slope - 4) < 0.3 < 10 < naive_slope

    rows = [
        (None, *row)
        for row in zip(*(values.tolist() for values in (user, app, hour, x, y)))
    ]
    rows += [("constant", 1, 1, period, 2, 5.0 * period) for period in range(3)]
    slopes_df = fixed_effects_slope(
        make_df(spark, rows, "g string, user int, app int, hour int, x int, y double"),
        **dict(
            x="x",
            y="y",
            group="g",
            cluster="user",
            unit="app",
            period="hour",
            periods=6,
        ),
    )
    assert_rows(
        slopes_df,
        [
            (None, 600, 12, naive_slope, slope, std_error),
            ("constant", 3, 1, *[None] * 3),
        ],
    )
