"""Row-level cleaning of activity data. Cleaning never drops, merges or imputes rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from screentide.functions.calendar import PARIS, local_day, local_hour, week_start
from screentide.functions.demographics import (
    AGE_BANDS,
    GENDER_CODES,
    Bands,
    age_band,
    extract_age,
    extract_gender,
    normalise_gender,
)
from screentide.functions.parsing import parse_timestamp


def unpack_demographics(
    activity: DataFrame, packed: str = "age_gender", gender: str = "gender"
) -> DataFrame:
    """Replace the packed column with `age` and the raw gender code."""
    unpacked_columns = {"age": extract_age(packed), gender: extract_gender(packed)}
    return activity.withColumns(unpacked_columns).drop(packed)


def recode_gender(
    df: DataFrame, gender: str = "gender", codes: Mapping[str, str] = GENDER_CODES
) -> DataFrame:
    """Map the known spellings of each gender to its canonical code."""
    return df.withColumn(gender, normalise_gender(gender, codes))


def clean(activity: DataFrame, codes: Mapping[str, str] = GENDER_CODES) -> DataFrame:
    """Replace `age_gender` with `age` and a normalised `gender`."""
    return recode_gender(unpack_demographics(activity), codes=codes)


def with_local_day(
    df: DataFrame, time_zone: str = PARIS, name: str = "day"
) -> DataFrame:
    """Set column `name` to the date of `timestamp` (a timestamp or ISO string) in `time_zone`."""
    if isinstance(df.schema["timestamp"].dataType, StringType):
        parsed = df.withColumn(name, parse_timestamp("timestamp"))
        return parsed.withColumn(name, local_day(name, time_zone))
    return df.withColumn(name, local_day("timestamp", time_zone))


def prepare_activity(
    activity: DataFrame,
    time_zone: str = PARIS,
    bands: Bands = AGE_BANDS,
    codes: Mapping[str, str] = GENDER_CODES,
) -> DataFrame:
    """Clean activity and add `band`, `day`, `local_hour` and `week` for downstream analyses.

    Spark prunes any derived columns that a job does not use.
    """
    derived_columns = {
        "band": age_band(bands=bands),
        "day": local_day(zone=time_zone),
        "local_hour": local_hour(zone=time_zone),
    }
    return (
        clean(activity, codes)
        .withColumns(derived_columns)
        .withColumn("week", week_start())
    )


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of `column`, including null."""
    return df.select(column).distinct()
