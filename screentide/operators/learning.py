"""Feature preparation and training helpers shared by the MLlib jobs."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from screentide.functions.expressions import named
from screentide.operators.combining import Transform, union_by_name
from screentide.workspace import materialize

# Fits a model on the first DataFrame and returns the second with prediction columns added.
Learner = Callable[[DataFrame, DataFrame], DataFrame]

NUM_FOLDS = 4

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 4


def index_categories(rows: DataFrame) -> DataFrame:
    """Assign each distinct `category` a 0-based `number` for use as a feature or class index.

    The window runs in a single task. This adds no scaling limit, since a model already has to
    hold weights for every category.
    """
    categories = rows.where("category IS NOT NULL").select("category").distinct()
    index_sql = "row_number() OVER (ORDER BY category) - 1 AS number"
    return materialize(categories.selectExpr("category", index_sql))


def with_sparse_features(rows: DataFrame, entries: str, size: int) -> DataFrame:
    """Add a sparse `features` vector from a SQL array of (number, value) in ascending order."""
    # Parsing the serialised VectorUDT from JSON is the only way to build it within the JVM.
    vector_fields = f"'type', 0, 'size', {size}, 'indices', {entries}.number, 'values', {entries}.value"
    vector_json = expr(
        f"to_json(named_struct('vector', named_struct({vector_fields})))"
    )
    parsed = from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )
    return rows.withColumn("features", parsed["vector"])


def with_features(rows: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Add a dense `features` vector from SQL expressions, replacing nulls with zero."""
    values_sql = ", ".join(
        f"coalesce(double({expression}), 0)" for expression in expressions
    )
    return rows.withColumn("features", array_to_vector(expr(f"array({values_sql})")))


def repartition_deterministically(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort materialized rows by `key` so that seeded sampling is reproducible."""
    num_partitions = max(_MIN_TASKS, math.ceil(rows.count() / _ROWS_PER_TASK))
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def cross_fit(
    rows: DataFrame,
    key: str,
    label: str,
    learner: Learner,
    fallback: Transform,
    seed: int = 0,
) -> DataFrame:
    """Return out-of-fold predictions, so no row is scored by a model trained on its own label.

    Rows are assigned to folds by hashing their unique `key`, and each fold is scored by a model
    trained on the labelled rows of the others. A fold containing all labelled rows is split
    recursively. `fallback` adds the prediction columns when no other row has a label to train on.
    """
    fold_sql = f"pmod(xxhash64({seed}, {key}), {NUM_FOLDS})"
    folds = (
        rows.groupBy(*named(number=fold_sql))
        .agg(*named(size="count(*)", labels=f"count({label})"))
        .collect()
    )
    labelled_count = sum(fold.labels for fold in folds)
    if labelled_count == 0:
        return fallback(rows)

    def predict_fold(fold) -> DataFrame:
        holdout_df = rows.where(f"{fold_sql} = {fold.number}")
        if fold.labels < labelled_count:
            train_df = rows.where(
                f"{fold_sql} != {fold.number} AND {label} IS NOT NULL"
            )
            return learner(train_df, holdout_df)
        if fold.size > 1:
            return cross_fit(holdout_df, key, label, learner, fallback, seed + 1)
        return fallback(holdout_df)

    with ThreadPoolExecutor(len(folds)) as pool:
        with_session = inheritable_thread_target(rows.sparkSession)
        futures = [pool.submit(with_session(predict_fold), fold) for fold in folds]
        return union_by_name(future.result() for future in futures)
