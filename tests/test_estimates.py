"""Test estimates against exact values, with enough users to put the sketches in estimation mode."""

import pytest

from screentide.plans.estimates import sampling, sketches
from tests.comparing import query_duckdb, assert_rows

NUM_USERS = 300_000


@pytest.fixture(scope="module")
def visits(spark):
    """Eight days of visits: every user in category `all`, every third also in `some` and null."""
    return (
        spark.range(NUM_USERS)
        .selectExpr("id AS user_id", "explode(array(id % 8, (id + 1) % 8)) AS offset")
        .selectExpr(
            "user_id",
            "DATE'2023-10-02' + int(offset) AS day",
            "DATE'2023-10-02' + 7 * int(offset / 7) AS week",
            "TIMESTAMP_NTZ'2023-10-02 10:00:00' AS timestamp",
            "explode(if(user_id % 3 = 0, array('all', 'some', NULL), array('all'))) AS category",
        )
    )


def test_reach_is_within_five_percent_at_every_grain(visits):
    daily_sketches_df = sketches.build_daily_reach_sketches(visits)
    assert daily_sketches_df.selectExpr("max(length(sketch))").first()[0] < 20_000
    estimates = sketches.estimate_reach(daily_sketches_df).collect()
    assert len(estimates) == 3 * (8 + 2 + 1)
    for row in estimates:
        covers_all_users = row.grain == "all" or (row.grain, row.period_start.day) == (
            "week",
            2,
        )
        expected_users = (
            NUM_USERS
            / (1 if covers_all_users else 4)
            / (1 if row.category == "all" else 3)
        )
        assert row.users == pytest.approx(expected_users, rel=0.05)


def test_overlap_error_is_within_five_percent_of_union_size(visits):
    overlaps = sketches.estimate_overlaps(visits).orderBy("week").collect()
    assert [(row.category_a, row.category_b) for row in overlaps] == [
        ("all", "some")
    ] * 2
    for row, union_size in zip(overlaps, (NUM_USERS, NUM_USERS / 4)):
        assert row.either_users == pytest.approx(union_size, rel=0.05)
        assert row.shared_users == pytest.approx(union_size / 3, abs=0.05 * union_size)


def test_detects_heavy_hitters_in_long_tailed_data(spark):
    app_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN 'one percent' "
    )
    app_expr += "WHEN id % 300 IN (5, 7) THEN 'too light' ELSE string(id) END"
    df = spark.range(NUM_USERS).selectExpr(
        f"{app_expr} AS application", "1 AS timestamp", "1 AS week"
    )
    heavy_hitters = sketches.estimate_heavy_applications(df).collect()
    expected = pytest.approx(
        {"hot": NUM_USERS / 3, "one percent": NUM_USERS / 100}, abs=0.002 * NUM_USERS
    )
    assert {row.application: row.estimated_rows for row in heavy_hitters} == expected
    assert {row.week_rows for row in heavy_hitters} == {NUM_USERS}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rank_error_sql = """
        WITH ranks AS (
            SELECT application, time_spent, count(*) AS ties,
                   sum(ties) OVER (PARTITION BY application ORDER BY time_spent) AS highest,
                   sum(ties) OVER (PARTITION BY application) AS row_count
            FROM ${union_activity} WHERE time_spent IS NOT NULL GROUP BY 1, 2)
        SELECT count(*), count_if(q * row_count BETWEEN highest - ties - 0.005 * row_count
                                                    AND highest + 0.005 * row_count + 1)
        FROM (SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50, p90, p99]) AS time_spent
              FROM result)
        LEFT JOIN ranks USING (application, time_spent, row_count)"""
    quantiles_df = sketches.approx_time_quantiles(spark, data_dir)
    [(num_quantiles, num_within_error)] = query_duckdb(
        data_dir, rank_error_sql, result=quantiles_df
    )
    assert num_quantiles == num_within_error > 0


def test_panel_samples_ten_percent_of_each_stratum_with_all_activity(
    spark, medium_dir, tmp_path
):
    panel_df = sampling.stratified_user_panel(spark, medium_dir, str(tmp_path))
    strata_sql = """
        SELECT band, gender, count(*) / ceil(count(*) / 10), ceil(count(*) / 10)::BIGINT
        FROM ${usual_demographics} GROUP BY 1, 2"""
    assert_rows(
        panel_df.groupBy("band", "gender", "weight").count(),
        query_duckdb(medium_dir, strata_sql),
    )
    panel_activity_sql = (
        "SELECT a.*, weight FROM ${union_activity} a JOIN panel USING (user_id)"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/activity")
    assert_rows(stored_df, query_duckdb(medium_dir, panel_activity_sql, panel=panel_df))


def test_panel_is_independent_of_row_order_and_unbiased_by_user_id(spark):
    users_df = spark.range(20_000).selectExpr(
        "id AS user_id", "int(id % 70) AS age", "'F' AS gender"
    )
    panel = sampling.sample_user_panel(users_df).collect()
    assert_rows(
        sampling.sample_user_panel(users_df.orderBy("age").repartition(3)), panel
    )
    assert 0.45 < sum(row.user_id < 10_000 for row in panel) / len(panel) < 0.55


def test_bootstrap_matches_analytic_clustered_standard_errors(spark, medium_dir):
    analytic_sql = """
        WITH residuals AS (
            SELECT category, count(*) AS n, sum(time_spent) AS spent,
                   sum(spent) OVER (PARTITION BY category)
                       / sum(n) OVER (PARTITION BY category) AS mean
            FROM ${categorized_activity}
            WHERE user_id IS NOT NULL AND time_spent IS NOT NULL GROUP BY category, user_id)
        SELECT category, count(*), any_value(mean), sqrt(sum((spent - mean * n) ^ 2)) / sum(n)
        FROM residuals GROUP BY category"""
    expected = {
        category: stats for category, *stats in query_duckdb(medium_dir, analytic_sql)
    }
    intervals = sampling.bootstrap_mean_intervals(spark, medium_dir).collect()
    assert len(intervals) == len(expected)
    for row in intervals:
        num_users, mean, std_error = expected[row.category]
        assert (row.users, row.mean_time) == (num_users, pytest.approx(mean))
        assert row.low <= row.high
        if num_users >= 100:
            assert row.std_error == pytest.approx(std_error, rel=0.3)
            assert row.low <= mean <= row.high
