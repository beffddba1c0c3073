"""Synthetic test data and helpers shared by the LLM tests."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import make_df

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "size",
    "copies",
    "spans",
    "label",
    "component",
    "words",
    "node",
)

_SYLLABLES = ("ka", "lo", "mi", "re", "tu", "sén", "val", "or", "ni", "da", "the", "ß")


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = rng.choices((" ", ", ", ". ", ".\n"), (24, 2, 2, 1), k=num_words)
    return "".join(map(str.__add__, words, separators)).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "É\u00a0é\u2003漢字 🙂🙂 \x00\x1c\x85 it's we'll 12³ <|endoftext|>  \n\n end\ufffd ",
    ),
    (7, generate_text(80, 1)),
    (7, generate_text(80, 1)),
    (7, generate_text(60, 2)),
    (None, generate_text(80, 1)),
    (None, generate_text(70, 3)),
    (-(2**63), generate_text(40, 4)),
    (2**63 - 1, generate_text(40, 4)),
    (8, "a" * 5000),
    (9, generate_text(70_000, 5)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text, ...) plus the `CONFLICTING_COLUMNS`."""
    df = make_df(spark, rows, f"doc_id long, text string{extra_ddl}").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node by checking every pair for an edge."""
    components = [{node} for node in range(num_nodes)]
    for i, j in combinations(range(num_nodes), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
