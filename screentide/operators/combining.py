"""Unions and skew-aware joins."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from screentide.functions.expressions import column_list_sql, quoted

# Session config key for the maximum in-memory size of a broadcast lookup, in bytes.
BROADCAST_LIMIT_SETTING = "spark.screentide.broadcastLimit"
BROADCAST_LIMIT = 32 * 1024 * 1024

# Session config key for the maximum number of rows per key in a single task.
HOT_KEY_SETTING = "spark.screentide.hotKeyRows"
HOT_KEY_ROWS = 20_000

NUM_SALTS = 32
# Any remaining key has under 1/200 of the rows; adaptive query execution splits it if needed.
MAX_SALTED_KEYS = 200

# Per-row overhead of a broadcast hash table, excluding field data.
_ROW_BYTES = 32

Transform = Callable[[DataFrame], DataFrame]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the maximum number of rows per key allowed in a single task."""
    return int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    # Each nested value is at least 3 characters as a string and uses a slot of at most 16 bytes.
    return f"32L + 6L * coalesce(octet_length(string({name})), 0)"


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured in-memory size of `rows` is within the broadcast limit.

    File size statistics can only rule a table out, because compressed size does not bound the row
    count. Otherwise, row sizes are summed in a scan that stops early once there are too many rows.
    """
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT))
    )
    if int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > limit:
        return False
    row_size_sql = " + ".join([str(_ROW_BYTES), *map(_field_size_sql, rows.schema)])
    limited_rows = rows.coalesce(1).limit(limit // _ROW_BYTES + 1)
    return (
        limited_rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()[0][0]
        <= limit
    )


def join_on(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: str = "true",
) -> DataFrame:
    """Join on `join_keys` and an optional extra condition, keeping the key columns of `rows`."""
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"{quoted(key)} {equality_op} {quoted(alias)}"
        for key, alias in key_aliases.items()
    ]
    join_condition = expr(" AND ".join([*predicates, f"({condition})"]))
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _build_hot_key_condition(
    rows: DataFrame, join_keys: Sequence[str]
) -> Column | None:
    """Return a predicate for the hot keys found by a fixed-size sketch, or None if none are hot."""
    top_k_sql = f"approx_top_k(xxhash64({column_list_sql(join_keys)}), {MAX_SALTED_KEYS}, {20 * MAX_SALTED_KEYS})"
    threshold = get_hot_key_threshold(rows)
    hot_key_hashes = [
        key_hash
        for key_hash, count in rows.selectExpr(top_k_sql).collect()[0][0]
        if count > threshold
    ]
    cast_keys = [
        col(quoted(key)).try_cast(rows.schema[key].dataType) for key in join_keys
    ]
    return xxhash64(*cast_keys).isin(hot_key_hashes) if hot_key_hashes else None


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: str = "true",
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key, mitigating key skew.

    The lookup is broadcast if its measured size allows. Otherwise `rows` is scanned for hot keys
    before a sort-merge join. Each hot key is salted across `NUM_SALTS` tasks, and only the lookup
    rows of hot keys are replicated. The salt is derived from the input partition id, so it
    distributes even identical rows and is deterministic across task retries.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join is inner, left, semi or anti, not {how!r}.")
    # Always hint the join strategy, because Spark would choose one based on compressed size.
    strategy = "broadcast" if fits_broadcast(lookup) else "merge"
    salt_columns = []
    if (
        strategy == "merge"
        and (is_hot := _build_hot_key_condition(rows, join_keys)) is not None
    ):
        num_salts = when(is_hot, NUM_SALTS).otherwise(1)
        salt_columns = ["_salt"]
        rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    options = {"nulls_match": nulls_match, "condition": condition}
    joined = join_on(
        rows, lookup.hint(strategy), [*join_keys, *salt_columns], how, **options
    )
    return joined.drop(*salt_columns) if salt_columns else joined
