"""Lists of day partitions to read or replace. Days have low cardinality, so lists stay small."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from screentide.functions.expressions import literal

# A date, an ISO date string, or None for rows with a null day.
Day = date | str | None

# Length of the Gregorian calendar cycle.
_CYCLE_YEARS = 400


def collect_distinct_days(df: DataFrame) -> list[str | None]:
    """Collect the distinct values of the `day` column as strings."""
    return [
        row[0]
        for row in df.select("day").distinct().selectExpr("string(day)").collect()
    ]


def _shift_day(day: str, offset: int) -> str:
    """Add `offset` days and format the date like Spark, which supports years outside 1-9999."""
    year, month, day_of_month = map(int, day.rsplit("-", 2))
    equivalent_year = _CYCLE_YEARS + year % _CYCLE_YEARS
    shifted = date(equivalent_year, month, day_of_month) + timedelta(offset)
    year += shifted.year - equivalent_year
    return f"{year:{'04d' if 0 <= year <= 9999 else '+05d'}}-{shifted:%m-%d}"


def expand_days(days: Iterable[str], before: int = 0, after: int = 0) -> list[str]:
    """Return each day with its `before` preceding and `after` following days, sorted and unique."""
    return sorted(
        {
            _shift_day(day, offset)
            for day in days
            for offset in range(-before, after + 1)
        }
    )


def build_day_filter(days: Iterable[Day]) -> str:
    """Build a SQL predicate matching `day` to `days`. It is never null, so it is safe to negate."""
    days = list(days)
    date_literals = ", ".join(
        f"DATE {literal(str(day))}" for day in days if day is not None
    )
    in_clause = f"day IN ({date_literals})" if date_literals else "false"
    return f"if(day IS NULL, {None in days}, {in_clause})"
