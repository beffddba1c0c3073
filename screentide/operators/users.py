"""Resolve conflicting activity records to a single age and gender per user."""

from pyspark.sql import DataFrame

from screentide.functions.demographics import KNOWN_GENDER
from screentide.functions.expressions import named


def usual_demographics(activity: DataFrame, usable_age: str = "true") -> DataFrame:
    """Return each user's most frequent `age` and known `gender`. Ties go to the lower age and to F.

    Only ages that satisfy the `usable_age` predicate are considered. Rows are pre-aggregated, so
    the windows process one row per user for each reported combination of age and gender.
    """
    attributes = {
        "age": f"if({usable_age}, age, NULL)",
        "gender": f"if({KNOWN_GENDER}, gender, NULL)",
    }
    frequency_exprs = {
        f"{name}_rows": f"sum(count) OVER (PARTITION BY user_id, {name})"
        for name in attributes
    }
    mode_exprs = {
        name: f"min_by({name}, struct(-{name}_rows, {name})) FILTER (WHERE {name} IS NOT NULL)"
        for name in attributes
    }
    return (
        activity.where("user_id IS NOT NULL")
        .groupBy("user_id", *named(**attributes))
        .count()
        .repartition("user_id")
        .select("*", *named(**frequency_exprs))
        .groupBy("user_id")
        .agg(*named(**mode_exprs))
    )
