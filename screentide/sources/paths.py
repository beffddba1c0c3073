"""Helpers for normalizing and scanning input paths."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from screentide.operators.combining import union_by_name

Paths = str | Sequence[str]


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    if not paths:
        raise ValueError("At least one input path is needed.")
    return [paths] if isinstance(paths, str) else list(paths)


def scan_all(paths: Paths, scan: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Read the paths in one scan, adding scans for repeated paths since Spark deduplicates them."""
    path_counts = Counter(as_list(paths))
    return union_by_name(
        scan([path for path in path_counts if path_counts[path] > i])
        for i in range(max(path_counts.values()))
    )
