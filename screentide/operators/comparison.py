"""Daily comparisons between the members of a dimension, such as gender.

Activity is first averaged into cells, keyed by timestamp, gender, age and application. A member's
daily value is the unweighted mean of its cells, regardless of how many rows each cell contains.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import elt, expr

from screentide.functions.demographics import AGE_BANDS, Bands, age_band
from screentide.functions.expressions import column_list_sql, literal, named, quoted

CELL_KEY = ("timestamp", "gender", "age", "application")

# Output column name for each metric's per-cell mean.
MEAN_NAMES = {
    "time_spent": "mean_time_spent",
    "times_opened": "mean_times_opened",
    "notifications_received": "mean_notifications_received",
    "times_opened_after_notification": "mean_times_opened_after_notifications",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension that groups cells by `column` and is named `criterion` in the output.

    `label` maps the column to the output `variable`. It is applied after aggregation, so members
    with the same label remain separate rows.
    """

    criterion: str
    column: str
    label: Callable[[str], Column] | None = None

    def variable(self) -> Column:
        """Return the output label for each row's dimension member."""
        return (
            self.label(self.column)
            if self.label
            else expr(f"string({quoted(self.column)})")
        )


AGE = Dimension("age", "age", age_band)
AGE_BAND = Dimension("age", "band")
GENDER = Dimension("gender", "gender")
SEXE = Dimension("sexe", "gender")
CATEGORY = Dimension("category", "category")


def average_cells(
    activity: DataFrame,
    group_keys: Sequence[str] = CELL_KEY,
    aliases: Mapping[str, str] = MEAN_NAMES,
) -> DataFrame:
    """Average each available metric of cleaned activity per cell. Null keys also form cells."""
    metrics = [metric for metric in aliases if metric in activity.columns]
    mean_exprs = {aliases[metric]: f"avg({quoted(metric)})" for metric in metrics}
    return activity.groupBy(*group_keys).agg(*named(**mean_exprs))


def label_members(members: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Add `variable` and `criterion`, using `dimension` as a 1-based index into `dimensions`.

    Both are null for unknown members, so the unknowns of all dimensions form a single series.
    """
    criteria_sql = ", ".join(literal(dimension.criterion) for dimension in dimensions)
    variables = [dimension.variable() for dimension in dimensions]
    return members.withColumn("variable", elt("dimension", *variables)).selectExpr(
        "*", f"if(variable IS NULL, NULL, elt(dimension, {criteria_sql})) AS criterion"
    )


def aggregate_by_dimensions(
    cells: DataFrame,
    dimensions: Sequence[Dimension],
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate cells to one row per `day`, dimension and member in a single pass.

    `measures` maps each output column to the cell column that it averages; the default is `value`
    from `mean_time_spent`. `tiebreak` orders the rows within a day by dimension, then member.
    """
    measures = measures or {"value": MEAN_NAMES["time_spent"]}
    columns = [dimension.column for dimension in dimensions]
    if not columns or len(set(columns)) != len(columns):
        raise ValueError(
            "A comparison needs at least one dimension, each on a column of its own."
        )
    when_clauses = " ".join(
        f"WHEN grouping({quoted(column)}) = 0 THEN {index}"
        for index, column in enumerate(columns, 1)
    )
    mean_exprs = {name: f"avg({quoted(source)})" for name, source in measures.items()}
    members = cells.groupingSets(
        [["day", column] for column in columns], "day", *columns
    ).agg(*named(dimension=f"CASE {when_clauses} END", **mean_exprs))
    return label_members(members, dimensions).selectExpr(
        "day",
        "criterion",
        "variable",
        *map(quoted, measures),
        f"struct(dimension, {column_list_sql(columns)}) AS tiebreak",
    )


def aggregate_known_members(
    cells: DataFrame,
    measures: Mapping[str, str] | None = None,
    bands: Bands = AGE_BANDS,
) -> DataFrame:
    """Aggregate cells to exactly one row per day and non-null age band, gender or category."""
    dated_cells = cells.where("timestamp IS NOT NULL").withColumn(
        "band", age_band(bands=bands)
    )
    daily_means = aggregate_by_dimensions(
        dated_cells, [AGE_BAND, GENDER, CATEGORY], measures
    )
    return daily_means.where("variable IS NOT NULL").drop("tiebreak")
