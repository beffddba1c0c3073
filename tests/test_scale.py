"""Scalability tests for physical plans and for fallbacks beyond broadcast and skew thresholds."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from screentide.catalog import get_jobs
from screentide.equivalents import get_equivalent_sql
from screentide.operators import graph, skew
from screentide.operators.combining import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    join_lookup,
)
from screentide.operators.skew import apply_with_skew_handling
from screentide.plans.audience.affinity import find_similar_audiences, find_communities
from screentide.plans.estimates.sampling import get_panel_activity
from screentide.plans.models.recommendations import recommend_applications
from screentide.plans.quality.exports import compute_hourly_coverage
from screentide.plans.report.analysis import read_report, get_series
from screentide.plans.report.trend import trend_report
from screentide.schemas import FEED_SCHEMA
from screentide.streaming import followups
from screentide.workspace import materialize
from tests.comparing import assert_matches_sql, assert_rows, at, make_df, use

JOBS = get_jobs()


def _explain_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def _capture_materialized_plans(module, capsys, monkeypatch) -> list[str]:
    """Patch the module's `materialize` and return a list that collects each call's query plan."""
    plans = []

    def materialize_spy(df):
        plans.append(_explain_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def _max_partition_fraction(df) -> float:
    counts = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def nothing_fits(configure):
    """Disable broadcast joins and lower the hot key threshold to trigger skew handling."""
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure(HOT_KEY_SETTING, "30")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_report_scans_four_columns_once_without_python_udfs(spark, small_dir, capsys):
    plan = _explain_plan(JOBS["moving_average_global"](spark, small_dir), capsys)
    operators = _parse_operators(plan)
    assert operators.count("Scan") == 2
    assert (
        "<timestamp:timestamp_ntz,age_gender:string,application:string,time_spent:int>"
        in plan
    )
    assert operators.count("BroadcastHashJoin") == 1
    assert operators[: operators.index("Expand")].count("Exchange") == 1
    assert not re.search("Python|SinglePartition|InMemoryRelation", plan)


def test_series_filter_is_pushed_down(spark, small_dir, tmp_path, capsys):
    trend_report(spark, small_dir, f"{tmp_path}/report")
    plan = _explain_plan(
        get_series(read_report(spark, str(tmp_path)), "M", "gender"), capsys
    )
    assert "EqualTo(criterion,gender), EqualTo(variable,M)" in plan


def test_sessionization_without_skew_shuffles_once(spark, small_dir, capsys):
    plan = _explain_plan(JOBS["usage_sessions"](spark, small_dir), capsys)
    assert _parse_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize("name", ["usage_sessions", "app_switching"])
def test_hot_key_detection_reads_only_user_id(
    spark, small_dir, capsys, monkeypatch, name
):
    plans = _capture_materialized_plans(skew, capsys, monkeypatch)
    JOBS[name](spark, small_dir)
    assert re.findall("ReadSchema: (.*)", plans[0]) == ["struct<user_id:bigint>"]


@pytest.mark.parametrize("name", ["weekly_app_movers", "top_apps_per_segment"])
def test_rankings_apply_partial_limit_before_shuffle(spark, small_dir, capsys, name):
    assert "row_number(), 10, Partial" in _explain_plan(
        JOBS[name](spark, small_dir), capsys
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, nothing_fits):
    df = spark.range(3200, numPartitions=32).selectExpr("id DIV 10000 AS key")
    joined_df = join_lookup(
        df, spark.range(3).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert (
        _max_partition_fraction(
            joined_df.selectExpr("value + spark_partition_id() AS task")
        )
        < 0.3
    )


def test_lookup_rows_are_replicated_only_for_hot_keys(spark, nothing_fits, capsys):
    lookup_df = spark.range(1000).selectExpr("int(id) AS key", "id AS value")
    uniform_df = spark.range(3000).selectExpr("id % 1000 AS key")
    assert "Generate" not in _parse_operators(
        _explain_plan(join_lookup(uniform_df, lookup_df, ["key"]), capsys)
    )
    skewed_df = join_lookup(
        uniform_df.selectExpr("if(key < 333, 7, key) AS key"), lookup_df, ["key"]
    )
    assert "THEN 31 ELSE 0 END" in _explain_plan(skewed_df, capsys)
    assert skewed_df.where("key = value").count() == skewed_df.count() == 3000


def test_large_table_in_small_files_is_not_broadcast(spark, tmp_path, capsys):
    spark.range(30_000_000).selectExpr("id DIV 1000000 AS key").write.parquet(
        f"{tmp_path}/lookup"
    )
    lookup_df = spark.read.parquet(f"{tmp_path}/lookup")
    joined_df = join_lookup(spark.range(3).toDF("key"), lookup_df, ["key"])
    assert "Broadcast" not in _explain_plan(joined_df, capsys)


def test_apps_with_identical_audiences_avoid_pairwise_join(spark):
    # A pairwise join would produce 200 million rows.
    raw_df = spark.range(20_000).selectExpr(
        "explode(array(1, 2, 3)) AS user_id", "lpad(id, 5, '0') AS application"
    )
    raw_df = raw_df.union(make_df(spark, [(4, "other")], raw_df.schema))
    first_eleven_apps = [f"{i:05d}" for i in range(11)]
    similar_df = find_similar_audiences(raw_df)
    assert similar_df.count() == 200_000
    neighbors_df = similar_df.where("application = '00000'").select(
        "position", "other_application"
    )
    assert_rows(neighbors_df, list(enumerate(first_eleven_apps))[1:])
    community_sizes_df = find_communities(raw_df).groupBy("community").count()
    assert_rows(community_sizes_df, [("00000", 20_000), ("other", 1)])
    recommended_df = (
        recommend_applications(raw_df)
        .where("user_id = 4")
        .select("position", "application")
    )
    assert_rows(recommended_df, list(enumerate(first_eleven_apps[:10], 1)))


def test_large_edge_tables_are_shuffled_only_once(
    spark, nothing_fits, capsys, monkeypatch
):
    plans = _capture_materialized_plans(graph, capsys, monkeypatch)
    edges_df = make_df(
        spark,
        [("a", "b", 1), ("b", "a", 1)],
        "source string, target string, weight int",
    )
    graph.page_rank(edges_df, tolerance=1)
    plan_lines = plans[-1].split("\n\n")[0].splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if "InMemoryTableScan" in line
    ]
    assert scan_indices and not any(
        "Exchange" in plan_lines[i - 1] for i in scan_indices
    )


def test_followups_semi_join_stored_rows_without_replicating_keys(
    spark, nothing_fits, tmp_path, capsys, monkeypatch
):
    plans = []
    original_with_next_event = followups.with_next_event

    def with_next_event_spy(pending_df, *args):
        plans.append(_explain_plan(pending_df, capsys))
        return original_with_next_event(pending_df, *args)

    monkeypatch.setattr(followups, "with_next_event", with_next_event_spy)
    job = followups.NotificationFollowups(spark, str(tmp_path))
    for delivery_id in (1, 2):
        unopened_notification = (
            delivery_id,
            at("2023-10-02 23:00"),
            *use(counters=(0, 1, 0)),
        )
        job.take_batch(make_df(spark, [unopened_notification], FEED_SCHEMA))
    assert "LeftSemi" in plans[-1] and "Generate" not in _parse_operators(plans[-1])


def test_hourly_coverage_spreads_long_gap_across_partitions(spark):
    coverage_df = compute_hourly_coverage(
        make_df(spark, [use("1970-01-01 00:00"), use()])
    )
    assert (
        _max_partition_fraction(coverage_df.selectExpr("spark_partition_id() AS task"))
        < 0.5
    )


def test_non_panel_rows_are_filtered_before_join(spark, nothing_fits, capsys):
    raw_df = spark.range(30_000).toDF("user_id")
    sampled_df = raw_df.where("xxhash64(0, user_id) < -7e18 OR user_id < 50")
    panel_df = sampled_df.selectExpr("*", "10 AS weight")
    activity_df = get_panel_activity(
        raw_df, make_df(spark, panel_df.collect(), panel_df.schema)
    )
    assert re.search(
        r"Condition : .*xxhash64\(0, \w+#\d+L, 42\) <= -7",
        _explain_plan(activity_df, capsys),
    )
    assert_rows(activity_df, panel_df)


def test_hot_key_is_not_shuffled_to_single_partition(spark, nothing_fits):
    df = spark.range(3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key"
    )

    def add_partition_id(subset_df):
        return subset_df.selectExpr("key", "spark_partition_id() AS task")

    result_df = apply_with_skew_handling(
        df, "key", ordinary=add_partition_id, hot=add_partition_id
    )
    assert result_df.count() == 3000
    assert _max_partition_fraction(result_df.where("key = 1")) == 1
    assert _max_partition_fraction(result_df.where("key IS NULL")) < 0.5


def test_results_match_sql_with_skew_handling_and_no_broadcast(
    spark, awkward_dir, nothing_fits
):
    job_names = [
        *(
            "trend_report",
            "trend_by_application",
            "category_trend_as_of",
            "user_profiles",
        ),
        *(
            "usage_sessions",
            "app_switching",
            "app_affinity",
            "app_communities",
            "app_switch_rank",
        ),
        *("upsert_activity", "erase_lapsed_users"),
    ]

    def check_job(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), get_equivalent_sql(name), awkward_dir
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_job, job_names))
