"""User-level sampling and bootstrap resampling.

All randomness comes from hashing a seed with the user id, so samples are deterministic across
runs, partitionings and task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import AGE_BANDS, Bands, age_band
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup
from screentide.operators.ordering import with_running_total
from screentide.operators.users import usual_demographics
from screentide.plans import inputs
from screentide.sources.parquet import save_parquet
from screentide.workspace import new_scratch_path, materialize

# The probability of drawing a user more often than this is below the resolution of a 32-bit hash.
_MAX_POISSON_DRAWS = 12

# Maximum number of the panel's highest hashes to put in the IN list of the activity prefilter.
_MAX_LISTED_HASHES = 1000


def sample_user_panel(
    activity: DataFrame,
    sample_one_in: int = 10,
    seed: int = 0,
    bands: Bands = AGE_BANDS,
) -> DataFrame:
    """Return a user sample stratified by age band and gender, with sampling weights.

    Each stratum contributes exactly one in `sample_one_in` of its users, rounded up.
    """
    users = materialize(
        usual_demographics(activity)
        .withColumn("band", age_band(bands=bands))
        .selectExpr("user_id", "band", "gender", f"xxhash64({seed}, user_id) AS lot")
    )
    ranked_users = with_running_total(
        users,
        "1",
        "place",
        order=["lot", "user_id"],
        block="shiftright(lot, 48)",
        within=["band", "gender"],
    )
    return (
        ranked_users.selectExpr(
            "*", f"(out_of + {sample_one_in - 1}) DIV {sample_one_in} AS drawn"
        )
        .where("place <= drawn")
        .selectExpr("user_id", "band", "gender", "out_of / drawn AS weight")
    )


def get_panel_activity(
    raw_activity: DataFrame, panel: DataFrame, seed: int = 0
) -> DataFrame:
    """Return all activity rows for the panel's users, with each user's sampling weight.

    Panel users have the lowest hashes for `seed`, except for a few from tiny strata, so a hash
    prefilter drops nearly all other rows before the join. Using a different seed from the panel's
    only makes the prefilter less selective.
    """
    hash_sql = f"xxhash64({seed}, user_id)"
    panel_hashes = panel.selectExpr(f"{hash_sql} AS lot").orderBy(
        "lot", ascending=False
    )
    top_hashes = [f"{row.lot}L" for row in panel_hashes.take(_MAX_LISTED_HASHES)] or [
        "NULL"
    ]
    prefiltered = raw_activity.where(
        f"{hash_sql} <= {top_hashes[-1]} OR {hash_sql} IN ({', '.join(top_hashes)})"
    )
    return join_lookup(
        prefiltered, panel.select("user_id", "weight"), ["user_id"], "inner"
    )


def _poisson_draws(hash_col: str) -> str:
    """Build a SQL expression that maps a uniform 32-bit hash column to a Poisson(1) count."""
    cdf = accumulate(
        1 / (math.e * math.factorial(draws)) for draws in range(_MAX_POISSON_DRAWS)
    )
    when_clauses = " ".join(
        f"WHEN {hash_col} < {round(cumulative_prob * 2**32) - 2**31} THEN {draws}"
        for draws, cumulative_prob in enumerate(cdf)
    )
    return f"CASE {when_clauses} ELSE {_MAX_POISSON_DRAWS} END"


def bootstrap_means(
    categorized: DataFrame, num_resamples: int = 256, seed: int = 0
) -> DataFrame:
    """Compute mean time per category, with a standard error and a 95% confidence interval.

    Uses the Poisson bootstrap: each resample draws each user an independent number of times, so
    no global user list is needed and per-user totals can be pre-aggregated within each partition.
    """
    user_totals = (
        categorized.where(all_not_null_sql("user_id", "time_spent"))
        .groupBy("category", "user_id")
        .agg(*named(time="sum(time_spent)", rows="count(*)"))
    )
    # Sample 0 is the original data, with every user counted once.
    sample_means = (
        user_totals.selectExpr("*", f"explode(sequence(0, {num_resamples})) AS sample")
        .selectExpr("*", f"shiftright(xxhash64({seed}, user_id, sample), 32) AS lot")
        .selectExpr("*", f"if(sample = 0, 1, {_poisson_draws('lot')}) AS draws")
        .groupBy("category", "sample")
        .agg(
            *named(
                users="count(*)",
                mean="try_divide(sum(draws * time), sum(draws * rows))",
            )
        )
    )
    resample_filter = "FILTER (WHERE sample > 0)"
    return sample_means.groupBy("category").agg(
        *named(
            users="max(users)",
            mean_time="max(mean) FILTER (WHERE sample = 0)",
            std_error=f"stddev(mean) {resample_filter}",
            low=f"percentile(mean, 0.025) {resample_filter}",
            high=f"percentile(mean, 0.975) {resample_filter}",
        )
    )


@job
def stratified_user_panel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sample 10% of users, stratified by age band and gender, and save their activity."""
    target = target or new_scratch_path(spark, "panel")
    panel = save_parquet(
        sample_user_panel(inputs.activity(spark, data_dir)), f"{target}/users"
    )
    save_parquet(
        get_panel_activity(inputs.read_raw_activity(spark, data_dir), panel),
        f"{target}/activity",
    )
    return panel


@job
def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for each category's mean time with a user-level bootstrap."""
    return bootstrap_means(inputs.categorized_activity(spark, data_dir))
