"""Frequent itemset mining over users' applications."""

from pyspark.sql import DataFrame

from screentide.functions.expressions import named
from screentide.operators.combining import join_lookup, union_by_name
from screentide.operators.overlap import Audiences
from screentide.workspace import materialize


def find_frequent_itemsets(audiences: Audiences, min_users: int) -> DataFrame:
    """Return all sorted sets of two or more `applications` shared by at least `min_users` users.

    Each level extends only the frequent itemsets, by one application. Baskets contain only frequent
    applications; at support s there are at most (mean basket size) / s of those, which bounds even
    the largest basket. Counts at each level are partially aggregated before the shuffle, so no
    task collects all users of an application.
    """
    baskets = materialize(
        audiences.members_of_large(min_users)
        .groupBy("user_id")
        .agg(*named(basket="sort_array(collect_list(application))"))
        .drop("user_id")
    )
    user_itemsets = _extend_itemsets(
        baskets.selectExpr("CAST(array() AS ARRAY<STRING>) AS applications", "basket")
    )
    levels = []
    while True:
        candidates = _extend_itemsets(user_itemsets)
        support_counts = candidates.groupBy("applications").agg(
            *named(users="count(*)")
        )
        levels.append(materialize(support_counts.where(f"users >= {min_users}")))
        if levels[-1].isEmpty():
            return union_by_name(levels)
        user_itemsets = join_lookup(candidates, levels[-1], ["applications"], "semi")


def _extend_itemsets(user_itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each remaining basket item, leaving later items in the basket."""
    return user_itemsets.selectExpr(
        "*", "posexplode(basket) AS (place, added)"
    ).selectExpr(
        "array_append(applications, added) AS applications",
        "slice(basket, place + 2, size(basket)) AS basket",
    )
