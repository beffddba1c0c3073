"""The application-to-category lookup and its change history."""

from pyspark.sql import DataFrame

from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup


def with_all_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join the lookup without deduplicating it; unmatched rows get a null category.

    The trend report uses this join, so an application listed twice is counted twice.
    """
    return join_lookup(df, categories, ["application"])


def deduplicate_categories(categories: DataFrame) -> DataFrame:
    """Return one row per application with a non-null category, keeping the minimum category."""
    return (
        categories.where(all_not_null_sql("application", "category"))
        .groupBy("application")
        .agg(*named(category="min(category)"))
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category` from the deduplicated lookup (null if unmatched), preserving the row count."""
    return join_lookup(df, deduplicate_categories(categories), ["application"])


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep one update per application and time, preferring the minimum category over a delete."""
    return (
        updates.where(all_not_null_sql("application", "changed_at"))
        .groupBy("application", "changed_at")
        .agg(*named(category="min(category)"))
    )


def build_category_history(categories: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 category history. A null `valid_from` or `valid_to` is unbounded."""
    versions = deduplicate_categories(categories).unionByName(
        _deduplicate_updates(updates), allowMissingColumns=True
    )
    return versions.selectExpr(
        "application",
        "category",
        "changed_at AS valid_from",
        "lead(changed_at) OVER (PARTITION BY application ORDER BY changed_at) AS valid_to",
    )


def apply_category_updates(categories: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all updates idempotently and return the current lookup, one row per application."""
    return (
        build_category_history(categories, updates)
        .where("valid_to IS NULL AND category IS NOT NULL")
        .select("application", "category")
    )


def with_category_as_of(
    df: DataFrame, categories: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the application's category as of each row's `timestamp` (a point-in-time join)."""
    validity_condition = (
        "(valid_from IS NULL OR valid_from <= timestamp) "
        "AND (valid_to IS NULL OR timestamp < valid_to)"
    )
    history = build_category_history(categories, updates)
    joined = join_lookup(df, history, ["application"], condition=validity_condition)
    return joined.drop("valid_from", "valid_to")


def build_category_pairs(
    summaries: DataFrame, period_column: str, summary_column: str
) -> DataFrame:
    """Self-join summaries into category pairs per period, with column suffixes `_a` and `_b`.

    The input has one row per period and category, so the lookup size bounds the pairs per period.
    """
    left, right = (
        summaries.selectExpr(
            period_column,
            f"category AS category_{side}",
            f"{summary_column} AS {summary_column}_{side}",
        )
        for side in "ab"
    )
    return left.join(right, period_column).where("category_a < category_b")
