"""K-means user segmentation based on the share of time spent in each category."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup
from screentide.operators.learning import (
    repartition_deterministically,
    index_categories,
    with_sparse_features,
)
from screentide.plans import inputs
from screentide.workspace import materialize


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each user's squared distance from their segment's centroid.

    A category missing from a profile contributes just its squared mean, so only the categories
    present in the profile are joined.
    """
    shares = assignments.selectExpr("user_id", "segment", "inline(profile)")
    segment_window = "OVER (PARTITION BY segment)"
    centroids = materialize(
        shares.groupBy("segment", "number")
        .agg(*named(total="sum(value)"))
        .selectExpr("segment", "number", f"total / sum(total) {segment_window} AS mean")
        .selectExpr("*", f"sum(mean * mean) {segment_window} AS squares")
    )
    return (
        join_lookup(shares, centroids, ["segment", "number"], "inner")
        .groupBy("user_id", "segment")
        .agg(
            *named(
                distance="greatest(max(squares) + sum(value * (value - 2 * mean)), 0)"
            )
        )
    )


def segment_users(
    categorized: DataFrame,
    num_segments: int = 8,
    max_iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each user's k-means `segment` and squared `distance` from its centroid."""
    category_times = materialize(
        categorized.where(
            f"{all_not_null_sql('user_id', 'category')} AND time_spent > 0"
        )
        .groupBy("user_id", "category")
        .agg(*named(time="sum(time_spent)"))
    )
    category_indices = index_categories(category_times)
    if (num_features := category_indices.count()) < 2:
        return category_times.selectExpr(
            "user_id", "0 AS segment", "0D AS distance"
        ).distinct()
    share_sql = "named_struct('number', own.number, 'value', own.time / total)"
    user_features = materialize(
        join_lookup(category_times, category_indices, ["category"], "inner")
        .groupBy("user_id")
        .agg(
            *named(
                times="sort_array(collect_list(struct(number, time)))",
                total="sum(time)",
            )
        )
        .selectExpr("user_id", f"transform(times, own -> {share_sql}) AS profile")
        .transform(with_sparse_features, "profile", num_features)
    )
    profiles = repartition_deterministically(user_features, "user_id")
    model = KMeans(
        k=num_segments, maxIter=max_iterations, seed=seed, predictionCol="segment"
    ).fit(profiles)
    return _compute_centroid_distances(
        materialize(model.transform(profiles).drop("features"))
    )


@job
def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their share of time in each category."""
    return segment_users(inputs.categorized_activity(spark, data_dir))
