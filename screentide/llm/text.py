"""Match and count whitespace-delimited words."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from screentide.functions.expressions import quoted

# A sequence of characters other than ASCII whitespace, consistent with Python's `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text_column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return expr(
        f"bigint(coalesce(regexp_count({quoted(text_column)}, r'{WORD_PATTERN}'), 0))"
    )
