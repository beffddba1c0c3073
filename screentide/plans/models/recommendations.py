"""Application recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup, union_by_name
from screentide.operators.ordering import (
    with_running_total,
    top_n_per_group,
    with_range_blocks,
)
from screentide.operators.overlap import (
    Audiences,
    symmetrize_pairs,
    limit_equivalent_applications,
    shared_users,
)
from screentide.operators.skew import apply_with_skew_handling, repartition_by_load
from screentide.plans import inputs
from screentide.plans.models.holdout import last_training_day
from screentide.schemas import ACTIVITY_KEY
from screentide.workspace import materialize

HELD_OUT_DAYS = 14


def _rank_by_popularity(audiences: Audiences, popularity_weight: float) -> DataFrame:
    """Return each application's rank (`place`, most users first) and popularity `bonus`."""
    order = ["rarity", "application"]
    blocked = with_range_blocks(
        audiences.sizes.selectExpr("*", "-users AS rarity"), order
    )
    bonus_sql = f"double({popularity_weight}) * users / {audiences.user_count()}"
    ranked = with_running_total(blocked, "1", "place", order=order, block="block")
    return materialize(
        ranked.selectExpr(*audiences.sizes.columns, "place", f"{bonus_sql} AS bonus")
    )


def _build_similarity_edges(
    audiences: Audiences, popularity: DataFrame, min_shared: int, min_cosine: float
) -> DataFrame:
    """Build edges from each application (`own_place`) to every similar application (`place`).

    `cosine` is the cosine similarity of their user sets, weighted by the number of equivalent
    applications that the source represents. `users` is the source application's user count.
    """

    def cosine_sql(overlap: str) -> str:
        return f"{overlap} / (sqrt(users) * sqrt(other_users))"

    pairs = shared_users(
        audiences, min_shared, threshold=lambda n: f"{cosine_sql(n)} >= {min_cosine}"
    )
    sources = popularity.selectExpr(
        "application", "users", "twins", "place AS own_place"
    )
    targets = popularity.selectExpr(
        "application AS other_application", "users AS other_users", "place", "bonus"
    )
    edges = join_lookup(symmetrize_pairs(materialize(pairs)), sources, ["application"])
    return materialize(
        join_lookup(edges, targets, ["other_application"]).selectExpr(
            "own_place",
            "users",
            "place",
            "bonus",
            f"twins * {cosine_sql('shared_users')} AS cosine",
        )
    )


def _select_top_unused(candidates: DataFrame, count: int) -> DataFrame:
    """Sum candidate scores and return each user's top `count` unused applications."""
    # Round scores so that floating-point summation order does not decide ties.
    scored = (
        candidates.groupBy("user_id", "place", "bonus")
        .agg(*named(cosine="sum(cosine)", unused="count(cosine) = count(*)"))
        .where("unused")
        .selectExpr("* EXCEPT (unused)", "rint((cosine + bonus) * 1e9) / 1e9 AS score")
    )
    return top_n_per_group(scored, ["user_id"], "score DESC, place", count)


def recommend_applications(
    raw: DataFrame,
    count: int = 10,
    min_shared: int = 3,
    min_cosine: float = 0.1,
    popularity_weight: float = 0.1,
) -> DataFrame:
    """Return the top `count` applications that each user has not used.

    An application's score is the sum of its similarities to the user's applications, plus a small
    bonus for its share of all users. An application with no similarity scores on popularity alone,
    so the top similar and most popular candidates together contain the exact overall top results.
    Applications with identical user sets score the same, so they are ranked through one
    representative and expanded at the end.
    """
    audiences, equivalent_apps = Audiences.of(raw).without_twins(min_shared)
    popularity = _rank_by_popularity(audiences, popularity_weight)
    user_apps = materialize(
        join_lookup(audiences.members, popularity, ["application"]).select(
            "user_id", "place", "bonus"
        )
    )
    # A null cosine marks a candidate as already used.
    used_marker = "double(NULL) AS cosine"
    self_edges = popularity.selectExpr(
        "place AS own_place", "users", "place", "bonus", used_marker
    )
    edges = union_by_name(
        [
            _build_similarity_edges(audiences, popularity, min_shared, min_cosine),
            self_edges,
        ]
    )
    # Each edge produces one candidate row per user of its source application.
    similar_candidate_count = edges.selectExpr("coalesce(sum(users), 0)").first()[0]
    edges = edges.drop("users")

    def select_top_similar(df: DataFrame) -> DataFrame:
        return _select_top_unused(join_lookup(df, edges, ["own_place"], "inner"), count)

    source_apps = user_apps.selectExpr("user_id", "place AS own_place")
    similar = apply_with_skew_handling(
        source_apps,
        "user_id",
        ordinary=select_top_similar,
        hot=select_top_similar,
        load=similar_candidate_count,
    )
    # Take enough of the most popular applications that `count` of them are new to the user.
    used_counts = materialize(user_apps.groupBy("user_id").agg(*named(used="count(*)")))
    popular_candidate_count = used_counts.selectExpr(
        f"coalesce(sum(used + {count}), 0)"
    ).first()[0]
    top_ranks = repartition_by_load(
        used_counts, ["user_id"], popular_candidate_count
    ).selectExpr(
        "user_id", f"explode(sequence(1, used + {count})) AS place", "0D AS cosine"
    )
    popular = join_lookup(
        top_ranks, popularity.select("place", "bonus"), ["place"], "inner"
    )
    candidates = union_by_name(
        df.select("user_id", "place", "bonus", "cosine")
        for df in (similar, popular, user_apps.selectExpr("*", used_marker))
    )
    # The similar and already-used rows together never exceed `popular_candidate_count`.
    candidates = repartition_by_load(
        candidates, ["user_id", "place"], 2 * popular_candidate_count
    )
    representatives = popularity.selectExpr("application AS leader", "place")
    app_names = materialize(
        limit_equivalent_applications(equivalent_apps, count).join(
            representatives, "leader"
        )
    )
    top_candidates = join_lookup(
        materialize(_select_top_unused(candidates, count)).drop("position"),
        app_names,
        ["place"],
    )
    ranked = top_n_per_group(
        top_candidates, ["user_id"], "score DESC, users DESC, application", count
    )
    return ranked.select("user_id", "position", "application", "score")


@job
def app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new applications per user, holding out the last two weeks for evaluation."""
    activity = inputs.activity(spark, data_dir).where(all_not_null_sql(*ACTIVITY_KEY))
    return recommend_applications(
        activity.where(f"day <= {last_training_day(activity, HELD_OUT_DAYS)}")
    )
