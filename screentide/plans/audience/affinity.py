"""Application affinity based on audience overlap."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named
from screentide.operators.combining import join_lookup
from screentide.operators.graph import connected_components
from screentide.operators.itemsets import find_frequent_itemsets
from screentide.operators.ordering import top_n_per_group
from screentide.operators.overlap import (
    Audiences,
    symmetrize_pairs,
    limit_equivalent_applications,
    shared_users,
    with_similarity,
)
from screentide.plans import inputs
from screentide.workspace import materialize


def find_similar_audiences(
    raw: DataFrame, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each application's top `count` matches by Jaccard similarity, with their lift."""
    audiences = Audiences.of(raw)
    representatives, app_mapping = audiences.without_twins(min_shared)
    self_pairs = representatives.sizes.where("twins > 1").selectExpr(
        "application", "application AS other_application", "users AS shared_users"
    )
    overlaps = materialize(
        symmetrize_pairs(shared_users(representatives, min_shared)).unionByName(
            self_pairs
        )
    )
    pairs = with_similarity(overlaps, representatives).withColumnsRenamed(
        {"application": "leader", "other_application": "other_leader"}
    )
    # Identical audiences share one ranking. Keep an extra entry, as self-matches are removed later.
    candidate_apps = limit_equivalent_applications(app_mapping, count + 1).selectExpr(
        "leader AS other_leader", "application AS other_application"
    )
    order = "jaccard DESC, other_application"
    candidate_pairs = join_lookup(pairs, candidate_apps, ["other_leader"], "inner")
    group_matches = materialize(
        top_n_per_group(candidate_pairs, ["leader"], order, count + 1).drop("position")
    )
    app_matches = join_lookup(
        app_mapping.drop("users"), group_matches, ["leader"], "inner"
    )
    top_matches = top_n_per_group(
        app_matches.where("application != other_application"),
        ["application"],
        order,
        count,
    )
    return top_matches.selectExpr(
        "application",
        "position",
        "other_application",
        "shared_users",
        "jaccard",
        f"(shared_users / users) * ({audiences.user_count()} / other_users) AS lift",
    )


def find_communities(
    raw: DataFrame, min_shared: int = 3, min_percent: int = 15
) -> DataFrame:
    """Find connected components of applications with at least `min_percent` Jaccard similarity.

    Each community is labelled with the application that sorts first.
    """
    if min_percent > 100:
        raise ValueError("Audiences overlap by 100 percent at most.")

    def jaccard_filter_sql(shared_expr: str) -> str:
        return f"100 * {shared_expr} >= {min_percent} * (users + other_users - {shared_expr})"

    representatives, app_mapping = Audiences.of(raw).without_twins(min_shared)
    pairs = shared_users(representatives, min_shared, threshold=jaccard_filter_sql)
    edges = materialize(
        pairs.selectExpr("application AS source", "other_application AS target")
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "leader")
    )
    members = materialize(
        join_lookup(app_mapping, components, ["leader"]).selectExpr(
            "application", "users", "coalesce(component, leader) AS component"
        )
    )
    communities = members.groupBy("component").agg(
        *named(community="min(application)", community_size="count(*)")
    )
    return join_lookup(members, communities, ["component"]).selectExpr(
        "application", "community", "community_size", "users"
    )


def find_frequent_application_sets(
    raw: DataFrame, min_support: float = 0.02, min_users: int = 5
) -> DataFrame:
    """Find all application sets that meet both `min_support` (a user fraction) and `min_users`."""
    audiences = Audiences.of(raw)
    total_users = audiences.user_count()
    min_support_count = max(
        min_users, math.ceil(Fraction(str(min_support)) * total_users)
    )
    return find_frequent_itemsets(audiences, min_support_count).selectExpr(
        "applications",
        "size(applications) AS set_size",
        "users",
        f"users / {total_users} AS support",
    )


@job
def app_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each application's ten closest matches by audience overlap."""
    return find_similar_audiences(inputs.read_raw_activity(spark, data_dir))


@job
def app_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications into communities connected by high audience overlap."""
    return find_communities(inputs.read_raw_activity(spark, data_dir))


@job
def frequent_app_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all application sets shared by at least two percent of users."""
    return find_frequent_application_sets(inputs.read_raw_activity(spark, data_dir))
