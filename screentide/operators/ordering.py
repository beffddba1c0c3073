"""Ordered computations over groups that are too large for one task.

Spark processes each window partition in a single task. These operators split the sort order into
blocks, process the blocks in parallel, and combine the results using only a few rows per block.
A `block` is any expression that is non-decreasing in the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from screentide.functions.expressions import column_list_sql, named, quoted
from screentide.operators.combining import join_on
from screentide.workspace import Store, materialize

# Number of consecutive integer values per block in `cumulative_counts`.
VALUES_PER_BLOCK = 4096


def with_range_blocks(
    rows: DataFrame, order: Sequence[str], store: Store = materialize
) -> DataFrame:
    """Add `block`, a range partition ID that balances rows regardless of the key distribution.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = rows.repartitionByRange(*order)
    return store(partitioned.selectExpr("*", "spark_partition_id() AS block"))


def with_trailing_mean(
    rows: DataFrame,
    column: str,
    name: str,
    *,
    order: Sequence[str],
    block: str,
    width: int,
) -> DataFrame:
    """Add the mean of `column` over each row and the `width - 1` preceding rows in the table.

    Only a block's first rows depend on earlier blocks, and only on their last rows. Means for these
    boundary rows, at most `2 * (width - 1)` per block, are recomputed in a separate partition.
    """
    if width < 1:
        raise ValueError("A moving average spans at least one row.")
    lookback = width - 1
    order_by = f"ORDER BY {column_list_sql(order)}"

    def trailing_mean_sql(partition: str) -> str:
        window = f"PARTITION BY {partition} {order_by} ROWS {lookback} PRECEDING"
        return f"avg({quoted(column)}) OVER ({window})"

    boundary_mean = trailing_mean_sql(f"_on_seam, if(_on_seam, NULL, {block})")
    return (
        rows.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {block} {order_by}) AS _place",
            f"lead(false, {lookback}, true) OVER (PARTITION BY {block} {order_by}) AS _near_end",
            f"{trailing_mean_sql(block)} AS _inside",
        )
        .selectExpr("*", f"_place <= {lookback} OR _near_end AS _on_seam")
        .selectExpr(
            "*", f"if(_place > {lookback}, _inside, {boundary_mean}) AS {quoted(name)}"
        )
        .drop("_place", "_near_end", "_inside", "_on_seam")
    )


def with_running_total(
    rows: DataFrame,
    value_expr: str,
    name: str,
    *,
    order: Sequence[str],
    block: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of `value_expr`. A constant 1 produces row numbers.

    Also adds the group total as `out_of`. `rows` is read twice, so it should be materialized or
    come directly from an aggregation.
    """
    keys = [*within, "_block"]
    partition_by = f"PARTITION BY {column_list_sql(within)}" if within else ""
    with_blocks = rows.selectExpr("*", f"{block} AS _block")
    offsets = (
        with_blocks.groupBy(*keys)
        .agg(*named(_total=f"sum({value_expr})"))
        .selectExpr(
            *keys,
            f"sum(_total) OVER ({partition_by} ORDER BY _block) - _total AS _offset",
            f"sum(_total) OVER ({partition_by}) AS out_of",
        )
    )
    running_window = f"PARTITION BY {column_list_sql(keys)} ORDER BY {column_list_sql(order)} ROWS UNBOUNDED PRECEDING"
    return (
        join_on(with_blocks, offsets, keys, nulls_match=True)
        .selectExpr(
            "*",
            f"_offset + sum({value_expr}) OVER ({running_window}) AS {quoted(name)}",
        )
        .drop("_block", "_offset")
    )


def cumulative_counts(
    rows: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each integer's count (`ties`), cumulative count (`up_to`) and group size (`out_of`).

    These give exact ranks and percentiles without sorting a whole group in a single task.
    """
    counts = rows.groupBy(*within, column).agg(*named(ties="count(*)"))
    block = f"{quoted(column)} DIV {VALUES_PER_BLOCK}"
    return with_running_total(
        counts, "ties", "up_to", order=[column], block=block, within=within
    )


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by the SQL `order`, numbered in `position`.

    Spark applies the limit in each task before the shuffle, so large groups are reduced map-side.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {column_list_sql(group_keys)} ORDER BY {order}) AS position"
    return rows.selectExpr("*", row_number_expr).where(f"position <= {limit}")


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the maximum row per key, comparing the `precedence` columns with nulls lowest.

    Additional `aggregates` are computed over all rows of the key. Partial aggregation reduces hot
    keys before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(
            *named(_winner=f"max(struct({column_list_sql(precedence)}))", **aggregates)
        )
        .selectExpr(*keys, "_winner.*", *aggregates)
    )
