"""Helpers for testing jobs end to end on small datasets against manually calculated results."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from screentide.catalog import get_jobs
from tests.awkward import write_tables
from tests.comparing import assert_rows

# A pair of (input rows by table name, expected rows by job name). A job name may be followed by
# " where " and a SQL predicate that filters the output before comparison.
Scenario = tuple[dict[str, list[tuple]], dict[str, list[tuple]]]


def submit_scenario_checks(
    spark: SparkSession, tmp_path_factory, scenarios: Iterable[Scenario]
) -> Iterator[dict[str, Future]]:
    """Submit all test cases to a thread pool and yield a dict of futures keyed by case.

    Cases run concurrently because each is too small to use all available cores.
    """

    def assert_job_output(case: str, data_dir: str, expected_rows: list[tuple]) -> None:
        job_name, _, predicate = case.partition(" where ")
        assert_rows(
            jobs[job_name](spark, data_dir).where(predicate or "true"), expected_rows
        )

    jobs = get_jobs()
    pool = ThreadPoolExecutor(6)
    futures = {}
    for tables, cases in scenarios:
        data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
        futures |= {
            case: pool.submit(assert_job_output, case, data_dir, rows)
            for case, rows in cases.items()
        }
    yield futures
    pool.shutdown(cancel_futures=True)
