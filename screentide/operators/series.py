"""Lags and moving averages over daily series. Windows are row-based and skip missing days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from screentide.functions.expressions import column_list_sql, quoted
from screentide.operators.ordering import with_trailing_mean

SERIES_KEY = ("criterion", "variable")
POINT_ORDER = ("day", "tiebreak")
SMOOTHING_WIDTH = 5


def with_index(
    points: DataFrame,
    series_keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = POINT_ORDER,
    value_column: str = "value",
) -> DataFrame:
    """Add `index`: the previous row's value in the same series, or null for the first row."""
    window = (
        f"PARTITION BY {column_list_sql(series_keys)} ORDER BY {column_list_sql(order)}"
    )
    return points.selectExpr(
        "*", f"lag({quoted(value_column)}) OVER ({window}) AS index"
    )


def with_smoothed_index(
    points: DataFrame,
    series_keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = POINT_ORDER,
    width: int = SMOOTHING_WIDTH,
) -> DataFrame:
    """Add `smoothed_index`: the mean `index` over the last `width` rows of the same series."""
    window = f"PARTITION BY {column_list_sql(series_keys)} ORDER BY {column_list_sql(order)} ROWS {width - 1} PRECEDING"
    return points.selectExpr("*", f"avg(index) OVER ({window}) AS smoothed_index")


def with_moving_avg(
    points: DataFrame,
    order: Sequence[str] = POINT_ORDER,
    width: int = SMOOTHING_WIDTH,
    block: str | None = None,
) -> DataFrame:
    """Add `moving_avg`: the mean `index` over the last `width` rows across all series.

    Work is partitioned by the first `order` column, unless `block` names a finer-grained column.
    """
    block = quoted(block or order[0])
    return with_trailing_mean(
        points, "index", "moving_avg", order=order, block=block, width=width
    )


def with_change(points: DataFrame) -> DataFrame:
    """Add `delta` and `ratio`, which compare `value` with `index`; null where undefined."""
    return points.selectExpr(
        "*", "value - index AS delta", "try_divide(value, index) AS ratio"
    )
