"""Daily usage for publication, generalized until every group meets a minimum user count."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import column_list_sql, named, all_not_null_sql
from screentide.operators.combining import union_by_name
from screentide.operators.ordering import top_n_per_group
from screentide.plans import inputs
from screentide.sources.parquet import save_parquet
from screentide.workspace import Store, new_scratch_path, scratch

MIN_USERS = 10

# Grouping keys for each generalization level, from finest to coarsest.
GENERALIZATION_LEVELS = (
    ("day", "category", "gender", "band", "application", "age"),
    ("day", "category", "gender", "band", "application"),
    ("day", "category", "gender", "band"),
    ("day", "category"),
)


class UnsafeReleaseError(Exception):
    """Raised when a release fails final validation, before anything is published."""


def _aggregate_per_user(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys, "user_id").agg(
        *named(rows="sum(rows)", time="sum(time)")
    )


def _large_groups(members: DataFrame, level: int, min_users: int) -> DataFrame:
    day_expr, *dimension_exprs = (
        name if name in GENERALIZATION_LEVELS[level] else f"NULL AS {name}"
        for name in GENERALIZATION_LEVELS[0]
    )
    return (
        members.groupBy(*GENERALIZATION_LEVELS[level])
        .agg(
            *named(
                users="count(*)",
                row_count="sum(rows)",
                mean_time="sum(time) / sum(rows)",
            )
        )
        .where(f"users >= {min_users}")
        .selectExpr(
            day_expr,
            f"{level} AS level",
            *dimension_exprs,
            "users",
            "row_count",
            "mean_time",
        )
    )


def _filter_to_small_groups(
    members: DataFrame, keys: tuple[str, ...], min_users: int
) -> DataFrame:
    """Return the members of groups with fewer than `min_users` users.

    The first `min_users` members of a group are enough to check its size, so no more are shuffled.
    """
    return (
        top_n_per_group(members, keys, "user_id", min_users)
        .selectExpr(
            "*", f"count(*) OVER (PARTITION BY {column_list_sql(keys)}) AS users"
        )
        .where(f"users < {min_users}")
    )


def _generalize_groups(
    usage: DataFrame, min_users: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the releasable groups and the per-user totals that qualify at no level."""
    released = []
    remaining = usage.selectExpr(
        *GENERALIZATION_LEVELS[0], "user_id", "1 AS rows", "time_spent AS time"
    )
    for level, keys in enumerate(GENERALIZATION_LEVELS):
        members = store(_aggregate_per_user(remaining, keys))
        released.append(_large_groups(members, level, min_users))
        remaining = _filter_to_small_groups(members, keys, min_users)
    return store(union_by_name(released)), remaining


def publish_usage(
    categorized: DataFrame, target: str, min_users: int = MIN_USERS
) -> DataFrame:
    """Write and return `target/release`, with one row per group of at least `min_users` users.

    Each row is released at the first of `GENERALIZATION_LEVELS` where its group of unreleased rows
    meets the threshold. Nulls are grouped like any other value. The suppressed row count is
    written to `target/withheld`. Rows with a null `timestamp`, `user_id` or `time_spent` are
    excluded.

    Intermediate data containing user IDs is deleted before returning. Fails if `target` already
    contains a release.
    """
    if min_users < 1:
        raise ValueError("A group has at least one user.")
    usage = categorized.where(all_not_null_sql("timestamp", "user_id", "time_spent"))
    with scratch(usage.sparkSession) as store:
        groups, suppressed = _generalize_groups(usage, min_users, store)
        withheld = store(
            suppressed.selectExpr("coalesce(sum(rows), 0) AS withheld_rows")
        )
        small_group_count, released_rows = groups.selectExpr(
            f"count_if(users < {min_users})", "coalesce(sum(row_count), 0)"
        ).first()
        if small_group_count:
            raise UnsafeReleaseError(
                f"{small_group_count} groups have fewer than {min_users} users."
            )
        if released_rows + withheld.first()[0] != usage.count():
            raise UnsafeReleaseError(
                "Released and withheld rows do not add up to the input."
            )
        release = save_parquet(groups, f"{target}/release")
        save_parquet(withheld, f"{target}/withheld")
    return release


@job
def anonymous_usage_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily usage without user IDs, aggregated into groups of at least ten users."""
    categorized = inputs.categorized_activity(spark, data_dir)
    return publish_usage(
        categorized, target or new_scratch_path(spark, "usage-release")
    )
