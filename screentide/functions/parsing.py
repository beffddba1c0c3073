"""Parse CSV text into typed values. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from screentide.functions.calendar import EPOCH
from screentide.functions.expressions import quoted

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_TIMESTAMP_SECONDS_PATTERN = (
    rf"^{_DATE_PATTERN}[ T]\d{{2}}:\d{{2}}:\d{{2}}{_UTC_OFFSET_PATTERN}?\z"
)

# Matches a field and its leading comma. Embedded quotes are doubled or backslash-escaped.
_CSV_FIELD_PATTERN = r',("(?:[^"\\]++|\\.|"")*+"(?=,|\z)|[^,]*+)'
_CSV_ESCAPE_PATTERN = r'\\(["\\])|"(")'


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into any number of raw fields. Commas inside quotes are not delimiters."""
    col_sql = quoted(line_col)
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {col_sql}), r'{_CSV_FIELD_PATTERN}', 1)"
    )
    return expr(
        f"""if(contains({col_sql}, '"'), {quote_aware_split}, split({col_sql}, ','))"""
    )


def unquote_field(field_col: str) -> Column:
    """Unquote and unescape a CSV field. Return null if the result is empty."""
    col_sql = quoted(field_col)
    unescaped = f"regexp_replace(substr({col_sql}, 2, length({col_sql}) - 2), r'{_CSV_ESCAPE_PATTERN}', '$1$2')"
    return expr(f"""
        CASE
            WHEN {col_sql} IN ('', '""') THEN NULL
            WHEN {col_sql} LIKE '"%"' THEN {unescaped}
            ELSE {col_sql}
        END""")


def parse_timestamp(text_col: str) -> Column:
    """Parse an ISO 8601 string as TIMESTAMP_NTZ in UTC. Assume UTC if there is no offset."""
    col_sql = quoted(text_col)
    epoch_micros = f"unix_micros(try_cast({col_sql} AS TIMESTAMP_LTZ))"
    return expr(rf"""
        CASE
            WHEN {col_sql} RLIKE r'^{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z' THEN try_cast({col_sql} AS TIMESTAMP_NTZ)
            WHEN {col_sql} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z'
                THEN {EPOCH} + {epoch_micros} * INTERVAL '0.000001' SECOND
        END""")


def parse_as(text_col: str, data_type: DataType) -> Column:
    """Parse a string column as `data_type`. Integers allow only an optional sign and digits."""
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text_col)
    cast_sql = f"try_cast({quoted(text_col)} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        return expr(
            f"CASE WHEN {quoted(text_col)} RLIKE r'{_INTEGER_PATTERN}' THEN {cast_sql} END"
        )
    return expr(cast_sql)


def matches_type_sql(text_col: str, data_type: DataType) -> str:
    """Build a predicate that strictly validates a string as `data_type`; null for null input."""
    if isinstance(data_type, TimestampNTZType):
        pattern = _TIMESTAMP_SECONDS_PATTERN
    else:
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
    col_sql = quoted(text_col)
    in_range = f"{col_sql} IS NULL OR try_cast({col_sql} AS {data_type.simpleString()}) IS NOT NULL"
    return f"({col_sql} RLIKE r'{pattern}' AND ({in_range}))"
