"""An audit of the category lookup against the applications in the activity data."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from screentide.catalog import job
from screentide.functions.expressions import named
from screentide.operators.combining import join_lookup
from screentide.plans import inputs


def normalize_name(column: str) -> Column:
    """Normalize names to Unicode NFC, trim surrounding spaces and convert to lowercase.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return normalize_udf(column)


def audit_lookup(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each used or listed application's status, with a likely match for unlisted ones."""
    activity_counts = (
        raw.where("application IS NOT NULL")
        .groupBy("application")
        .agg(*named(activity_rows="count(*)"))
    )
    lookup = categories.where("application IS NOT NULL")
    lookup_counts = lookup.groupBy("application").agg(
        *named(lookup_rows="count(*)", categories="count(DISTINCT category)")
    )
    normalized_names = lookup.groupBy(
        normalize_name("application").alias("spelling")
    ).agg(*named(near_match="min(application)"))
    applications = activity_counts.join(
        lookup_counts, "application", "full"
    ).withColumn("spelling", normalize_name("application"))
    return join_lookup(applications, normalized_names, ["spelling"]).selectExpr(
        "application",
        """CASE
            WHEN lookup_rows IS NULL THEN 'unlisted'
            WHEN activity_rows IS NULL THEN 'unused'
            WHEN categories = 0 THEN 'no_category'
            WHEN categories > 1 THEN 'ambiguous'
            WHEN lookup_rows > 1 THEN 'repeated'
            ELSE 'ok'
        END AS status""",
        "coalesce(activity_rows, 0) AS activity_rows",
        "coalesce(lookup_rows, 0) AS lookup_rows",
        "if(lookup_rows IS NULL, near_match, NULL) AS near_match",
    )


@job
def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the category lookup for missing, duplicate, ambiguous and unused applications."""
    return audit_lookup(
        inputs.read_raw_activity(spark, data_dir), inputs.categories(spark, data_dir)
    )
