"""Repartitioning that keeps tasks balanced, even when the key distribution is skewed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from screentide.operators.combining import Transform, get_hot_key_threshold, join_lookup
from screentide.workspace import materialize

# Session config key for the target number of rows per aggregation or sort task.
TASK_ROWS_SETTING = "spark.screentide.taskRows"
TASK_ROWS = 500_000


def repartition_by_load(rows: DataFrame, keys: Sequence[str], load: int) -> DataFrame:
    """Repartition by `keys`, targeting about `TASK_ROWS` rows per task for `load` total rows.

    By default, Spark sizes partitions by compressed bytes and caps their number. Downstream hash
    tables and sorts are many times larger, and would grow with the input.
    """
    spark = rows.sparkSession
    num_partitions = ceil(load / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    *,
    ordinary: Transform,
    hot: Transform,
    unfiltered: DataFrame | None = None,
    load: int | None = None,
) -> DataFrame:
    """Apply `hot` to rows with hot keys and `ordinary` to the rest, then union the results.

    Ordinary keys are repartitioned once, so any aggregation or window that includes the key needs
    no further shuffle. Hot keys remain spread across partitions, and `hot` must aggregate them in
    stages. Both transforms must produce the same result for a given key.

    If provided, `unfiltered` is used to count keys. It is a superset of `rows`, so it identifies
    every hot key, and only its key column needs to be read.

    The partition count is based on the counted rows. If `ordinary` expands them, pass the expanded
    row count as `load`.
    """
    is_hot = f"count > {get_hot_key_threshold(rows)}"
    key_counts = materialize(
        (rows if unfiltered is None else unfiltered).groupBy(key).count()
    )
    summary_exprs = f"any({is_hot})", f"coalesce(sum(if({is_hot}, 0, count)), 0)"
    has_hot_keys, ordinary_row_count = key_counts.selectExpr(*summary_exprs).first()
    load = ordinary_row_count if load is None else load
    if not has_hot_keys:
        return ordinary(repartition_by_load(rows, [key], load))
    hot_keys = materialize(key_counts.where(is_hot).select(key))
    ordinary_rows, hot_rows = (
        join_lookup(rows, hot_keys, [key], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    return ordinary(repartition_by_load(ordinary_rows, [key], load)).unionByName(
        hot(hot_rows)
    )
