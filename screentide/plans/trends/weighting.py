"""Effects of weighting and of the active users' demographic mix on mean time spent."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import KNOWN_DEMOGRAPHICS
from screentide.functions.expressions import named, all_not_null_sql
from screentide.plans import inputs

_HAS_TIMESTAMP_AND_DURATION = all_not_null_sql("timestamp", "time_spent")


def compare_weightings(activity_df: DataFrame) -> DataFrame:
    """Compute row-, cell- and user-weighted mean time per day and gender in a single pass."""
    group_cols = ["day", "gender"]
    cell_cols = ["timestamp", "age", "application"]
    totals_df = (
        activity_df.where(_HAS_TIMESTAMP_AND_DURATION)
        .groupingSets(
            [[*group_cols, *cell_cols], [*group_cols, "user_id"]],
            *group_cols,
            *cell_cols,
            "user_id",
        )
        .agg(
            *named(
                is_cell="grouping(user_id) = 1", time="sum(time_spent)", rows="count(*)"
            )
        )
    )
    cell_filter = "FILTER (WHERE is_cell)"
    user_filter = "FILTER (WHERE user_id IS NOT NULL)"
    return totals_df.groupBy(*group_cols).agg(
        *named(
            row_mean=f"sum(time) {cell_filter} / sum(rows) {cell_filter}",
            cell_mean=f"avg(time / rows) {cell_filter}",
            user_mean=f"avg(time / rows) {user_filter}",
            row_count=f"sum(rows) {cell_filter}",
            cells=f"count(*) {cell_filter}",
            users=f"count(*) {user_filter}",
        )
    )


def decompose_weekly_change(activity_df: DataFrame) -> DataFrame:
    """Decompose the week-over-week change in mean time into mix and rate effects per age band.

    If a band is missing from one week, its share is zero and its mean is taken from the other week.
    """
    band_stats_df = (
        activity_df.where(_HAS_TIMESTAMP_AND_DURATION)
        .groupBy("week", "band")
        .agg(*named(rows="count(*)", mean="avg(time_spent)"))
        .selectExpr("*", "rows / sum(rows) OVER (PARTITION BY week) AS share")
        .selectExpr("week", "band", "struct(share, mean) AS figures")
    )
    week_window = "OVER (PARTITION BY week)"
    return (
        band_stats_df.selectExpr(
            "band",
            "stack(2, week, figures, NULL, week + 7, NULL, figures) AS (week, now, before)",
        )
        .groupBy("week", "band")
        .agg(*named(now="max(now)", before="max(before)"))
        .selectExpr(
            "*",
            f"count(now) {week_window} > 0 AND count(before) {week_window} > 0 AS comparable",
        )
        .where("comparable")
        .selectExpr(
            "week",
            "band",
            "(coalesce(now.share, 0) - coalesce(before.share, 0)) * coalesce(before.mean, now.mean)"
            " AS mix_effect",
            "coalesce(now.share * (now.mean - before.mean), 0) AS rate_effect",
        )
    )


def _scale_to_target(margin_col: str) -> str:
    """Return SQL that rescales the weights in `state` to match the target totals for `margin_col`."""
    marginal_total_sql = f"""aggregate(
        filter(state, peer -> peer.cell.{margin_col} = own.cell.{margin_col}),
        double(0),
        (total, peer) -> total + peer.weight * peer.cell.rows)"""
    weight_sql = f"own.weight * own.cell.{margin_col}_target / {marginal_total_sql}"
    return f"transform(state, own -> struct(own.cell AS cell, {weight_sql} AS weight))"


def rake_weeks(activity_df: DataFrame, passes: int = 20) -> DataFrame:
    """Compute raking weights that match each week to the overall age band and gender marginals.

    The first aggregation leaves one row per week, band and gender, so the windows are small and
    iterative proportional fitting runs on a single short array per week.
    """
    week_share_sql = "sum(rows) OVER (PARTITION BY week) / sum(rows) OVER ()"
    target_exprs = [
        f"{week_share_sql} * sum(rows) OVER (PARTITION BY {margin_col}) AS {margin_col}_target"
        for margin_col in ("band", "gender")
    ]
    raking_sql = f"""aggregate(
        flatten(array_repeat(array('band', 'gender'), {passes})),
        transform(cells, cell -> struct(cell AS cell, double(1) AS weight)),
        (state, margin) ->
            if(margin = 'band', {_scale_to_target("band")}, {_scale_to_target("gender")}))"""
    cell_sql = "struct(band, gender, rows, time, band_target, gender_target)"
    week_window = "OVER (PARTITION BY week)"
    return (
        activity_df.where(f"{_HAS_TIMESTAMP_AND_DURATION} AND {KNOWN_DEMOGRAPHICS}")
        .groupBy("week", "band", "gender")
        .agg(*named(rows="count(*)", time="sum(time_spent)"))
        .selectExpr("*", *target_exprs)
        .groupBy("week")
        .agg(*named(cells=f"sort_array(collect_list({cell_sql}))"))
        .selectExpr("week", f"inline({raking_sql})")
        .selectExpr(
            "week",
            "cell.band",
            "cell.gender",
            "weight",
            f"sum(weight * cell.time) {week_window} / sum(weight * cell.rows) {week_window} AS adjusted_mean",
        )
    )


@job
def mean_weighting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report's mean of cell means with means that weight rows or users equally."""
    return compare_weightings(inputs.activity(spark, data_dir))


@job
def change_by_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each week's change in mean time into age mix and usage rate effects."""
    return decompose_weekly_change(inputs.activity(spark, data_dir))


@job
def raked_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mean time, reweighted to the same age and gender distributions."""
    return rake_weeks(inputs.activity(spark, data_dir))
