"""Time-based train/test split."""

from pyspark.sql import DataFrame

from screentide.functions.expressions import literal


def last_training_day(df: DataFrame, holdout_days: int, day: str = "day") -> str:
    """Return the date before the final `holdout_days` as a SQL literal, null if `df` is empty."""
    cutoff = df.selectExpr(f"string(max({day}) - {holdout_days})").first()[0]
    return f"date({literal(cutoff)})"
