"""Fixed schemas of the input tables. All timestamps are in UTC and all fields are nullable."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COUNTERS = (
    "time_spent",
    "times_opened",
    "notifications_received",
    "times_opened_after_notification",
)

# Natural key of an activity row. It is not enforced upstream.
ACTIVITY_KEY = ("timestamp", "user_id", "application")

# The current feed record per key is the maximum by these columns. The first two resolve all ties.
FEED_PRECEDENCE = ("received_at", "delivery_id", "age_gender", *COUNTERS)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACTIVITY_COLUMNS = {
    "timestamp": TimestampNTZType(),
    "user_id": LongType(),
    "age_gender": StringType(),
    "application": StringType(),
    **dict.fromkeys(COUNTERS, IntegerType()),
}

ACTIVITY_SCHEMA = _schema(**_ACTIVITY_COLUMNS)
FEED_SCHEMA = _schema(
    delivery_id=LongType(), received_at=TimestampNTZType(), **_ACTIVITY_COLUMNS
)
CATEGORIES_SCHEMA = _schema(application=StringType(), category=StringType())
CATEGORY_UPDATES_SCHEMA = _schema(
    application=StringType(), category=StringType(), changed_at=TimestampNTZType()
)
CSV_LINES_SCHEMA = _schema(
    file_id=LongType(), line_no=LongType(), raw_line=StringType()
)


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType(schema.fields + _schema(**columns).fields)
