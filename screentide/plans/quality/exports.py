"""Data quality audits of the activity exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import (
    PARIS,
    local_day,
    local_hour,
    time_bucket_index,
    time_bucket_start,
)
from screentide.functions.demographics import (
    KNOWN_GENDER,
    PLAUSIBLE_AGE,
    normalise_gender,
)
from screentide.functions.expressions import (
    column_list_sql,
    literal,
    named,
    all_not_null_sql,
    quoted,
)
from screentide.operators.cleaning import (
    clean,
    get_distinct_values,
    unpack_demographics,
    with_local_day,
)
from screentide.operators.combining import union_by_name
from screentide.operators.skew import apply_with_skew_handling
from screentide.plans import inputs
from screentide.schemas import ACTIVITY_SCHEMA, ACTIVITY_KEY, COUNTERS

# Each SQL predicate is true when a cleaned row violates the rule.
ROW_RULES = {
    "null_key": f"NOT {all_not_null_sql(*ACTIVITY_KEY)}",
    "off_hour": "timestamp != hour_start",
    "bad_age": f"({PLAUSIBLE_AGE}) IS NOT TRUE",
    "bad_gender": f"({KNOWN_GENDER}) IS NOT TRUE",
    "null_counter": f"NOT {all_not_null_sql(*COUNTERS)}",
    "negative_counter": f"least({column_list_sql(COUNTERS)}) < 0",
    "excess_opens": "times_opened_after_notification > least(notifications_received, times_opened)",
}

_HOURS_PER_CHUNK = 10_000


def _count_duplicates(keys: DataFrame) -> DataFrame:
    duplicate_counts = keys.groupBy(*ACTIVITY_KEY).agg(*named(repeats="count(*) - 1"))
    return duplicate_counts.agg(*named(repeated_key="coalesce(sum(repeats), 0)"))


def check_rules(raw: DataFrame, rules: Mapping[str, str] = ROW_RULES) -> DataFrame:
    """Count the rows that violate each rule and the rows that duplicate a key.

    Violations are counted during the scan. Only the key columns are shuffled, and each task
    receives a bounded number of keys.
    """
    failure_exprs = {
        rule: f"count_if({predicate})" for rule, predicate in rules.items()
    }
    failure_counts = (
        clean(raw)
        .withColumn("hour", time_bucket_index())
        .withColumn("hour_start", time_bucket_start("hour"))
        .agg(*named(total_rows="count(*)", **failure_exprs))
    )
    rows_with_user_id = raw.where("user_id IS NOT NULL")
    keys = rows_with_user_id.where(all_not_null_sql(*ACTIVITY_KEY)).select(
        *ACTIVITY_KEY
    )
    duplicate_counts = apply_with_skew_handling(
        keys,
        "user_id",
        ordinary=_count_duplicates,
        hot=_count_duplicates,
        unfiltered=rows_with_user_id,
    )
    counts = failure_counts.unionByName(duplicate_counts, allowMissingColumns=True)
    total_exprs = {name: f"coalesce(sum({quoted(name)}), 0)" for name in counts.columns}
    return (
        counts.agg(*named(**total_exprs))
        .unpivot("total_rows", [*failure_exprs, "repeated_key"], "rule", "failed_rows")
        .select("rule", "failed_rows", "total_rows")
    )


def count_gender_codes(raw: DataFrame) -> DataFrame:
    """Count rows and users per raw gender code, alongside its normalized value."""
    return (
        unpack_demographics(raw, gender="raw_code")
        .groupBy("raw_code")
        .agg(*named(row_count="count(*)", users="count(DISTINCT user_id)"))
        .withColumn("gender", normalise_gender("raw_code"))
        .select("raw_code", "gender", "row_count", "users")
    )


def reconcile(first: DataFrame, second: DataFrame, zone: str = PARIS) -> DataFrame:
    """Count keys per day that are in only one export, or in both with equal or differing rows."""
    tagged = union_by_name(
        [first.selectExpr("*", "1 AS export"), second.selectExpr("*", "2 AS export")]
    )
    # `exports` is a bitmask with one bit per export, so 3 means both.
    distinct_rows = (
        tagged.where(all_not_null_sql(*ACTIVITY_KEY))
        .groupBy(*ACTIVITY_SCHEMA.names)
        .agg(*named(exports="bit_or(export)"))
    )
    keys = distinct_rows.groupBy(*ACTIVITY_KEY).agg(
        *named(exports="bit_or(exports)", alike="every(exports = 3)")
    )
    return (
        with_local_day(keys, zone)
        .groupBy("day")
        .agg(
            *named(
                only_first="count_if(exports = 1)",
                only_second="count_if(exports = 2)",
                agreeing="count_if(alike)",
                differing="count_if(exports = 3 AND NOT alike)",
            )
        )
    )


def compute_hourly_coverage(raw: DataFrame, zone: str = PARIS) -> DataFrame:
    """Return the row count, user count and gap length for every hour in the data's time range.

    The only unpartitioned window processes at most one row per hour, regardless of input size.
    """
    active_hours = (
        raw.where("timestamp IS NOT NULL")
        .groupBy(time_bucket_index().alias("busy"))
        .agg(*named(row_count="count(*)", users="count(DISTINCT user_id)"))
        .selectExpr("*", "coalesce(lead(busy) OVER (ORDER BY busy) - 1, busy) AS until")
    )
    # An outlier timestamp can create a gap of centuries, so explode gaps in chunks.
    chunk_end_sql = f"least(stretch + {_HOURS_PER_CHUNK - 1}, until)"
    return (
        active_hours.selectExpr(
            "*", f"explode(sequence(busy, until, {_HOURS_PER_CHUNK})) AS stretch"
        )
        .repartition(
            int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stretch"
        )
        .selectExpr("*", f"explode(sequence(stretch, {chunk_end_sql})) AS number")
        .withColumn("hour", time_bucket_start("number"))
        .withColumns(
            {"day": local_day("hour", zone), "local_hour": local_hour("hour", zone)}
        )
        .selectExpr(
            "hour",
            "day",
            "local_hour",
            "if(number = busy, row_count, 0) AS row_count",
            "if(number = busy, users, 0) AS users",
            "int(if(number = busy, 0, until - busy)) AS gap_hours",
        )
    )


@job
def activity_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each export that violate each data quality rule."""
    return union_by_name(
        check_rules(export).selectExpr(f"{literal(name)} AS source", "*")
        for name, export in inputs.exports(spark, data_dir).items()
    )


@job
def gender_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw gender codes and their normalized values to reveal unmapped spellings."""
    return count_gender_codes(inputs.read_raw_activity(spark, data_dir))


@job
def distinct_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct gender values after cleaning."""
    return get_distinct_values(
        clean(inputs.read_raw_activity(spark, data_dir)), "gender"
    )


@job
def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and conflicts between the two exports, which a union would double-count."""
    return reconcile(*inputs.exports(spark, data_dir).values())


@job
def hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly data volume and the duration of collection outages."""
    return compute_hourly_coverage(inputs.read_raw_activity(spark, data_dir))
