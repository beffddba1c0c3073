"""Test k-anonymous releases and data erasure against hand-computed examples."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from screentide.operators.cleaning import prepare_activity
from screentide.plans.privacy import release
from screentide.plans.privacy.erasure import (
    CUTOFF,
    IncompleteErasureError,
    RetainedActivity,
)
from tests.comparing import assert_rows, make_df, use
from tests.stopping import stopped_at_change

# With k = 2, each pair of users needs one more generalization level than the previous pair.
USAGE = [
    *(use(user=1), use(user=1), use(user=2, time=-5)),
    *(use(user=3, who="31-F"), use(user=4, who="32-f")),
    *(use(user=5, app="B"), use(user=6, app=None)),
    *(use(user=7, who="30-H"), use(user=8, who=None)),
    *(use("2023-10-02 22:00", user=9), use("2023-10-02 22:00", user=9)),
    *(use(None), use(user=None), use(time=None)),
]

# The cutoff is a local date, which starts at 22:00 UTC on the previous day.
EXPIRED_ROWS = [use("2023-10-08 21:59", user=1), use(None, user=1), use(None, user=2)]
EXPIRING_NEXT_ROWS = [
    use("2023-10-08 22:00", user=3, app=None, time=None),
    use(user=3),
    use(user=3),
]
RETAINED_ROWS = [use("2023-11-01 10:00", user=4), use(None, user=4), use(user=None)]
ALL_ROWS = [*EXPIRED_ROWS, *EXPIRING_NEXT_ROWS, *RETAINED_ROWS]
NEXT_CUTOFF = date(2023, 10, 10)


def _prepare_categorized_usage(spark):
    return prepare_activity(make_df(spark, USAGE)).selectExpr(
        "*", "string(NULL) AS category"
    )


def _read_user_ids_from_files(folder: Path) -> set[int | None]:
    columns = (pq.read_table(path)["user_id"] for path in folder.rglob("*.parquet"))
    return {user_id for column in columns for user_id in column.to_pylist()}


def test_rows_are_minimally_generalized_or_suppressed(spark, tmp_path):
    day, age_band = date(2023, 10, 2), "26-35 ans"
    expected = [
        (day, 0, None, "F", age_band, "A", 30, 2, 3, 5.0),
        (day, 1, None, "F", age_band, "A", None, 2, 2, 10.0),
        (day, 2, None, "F", age_band, None, None, 2, 2, 10.0),
        (day, 3, None, None, None, None, None, 2, 2, 10.0),
    ]
    assert_rows(
        release.publish_usage(_prepare_categorized_usage(spark), str(tmp_path), 2),
        expected,
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/withheld"), [(2,)])


def test_release_violating_k_anonymity_is_not_published(spark, tmp_path, monkeypatch):
    original_large_groups = release._large_groups
    monkeypatch.setattr(
        release,
        "_large_groups",
        lambda df, level, _: original_large_groups(df, level, 1),
    )
    with pytest.raises(release.UnsafeReleaseError, match="fewer than 2 users"):
        release.publish_usage(_prepare_categorized_usage(spark), str(tmp_path), 2)
    assert not list(tmp_path.iterdir())


@pytest.mark.filterwarnings("error:The erasure is complete only")
def test_rerun_after_interruption_leaves_no_erased_rows_on_disk(spark, tmp_path):
    with stopped_at_change(1):
        RetainedActivity(spark, str(tmp_path)).create(make_df(spark, ALL_ROWS), CUTOFF)
    table = RetainedActivity(spark, str(tmp_path))
    with pytest.warns(IncompleteErasureError):
        table.create(make_df(spark, ALL_ROWS), CUTOFF)
        table.erase(CUTOFF)
    assert_rows(table.read(), EXPIRING_NEXT_ROWS + RETAINED_ROWS)
    assert [erasure[:4] for erasure in table.erasures()] == [("2023-10-09", 2, 3, 6)]
    assert _read_user_ids_from_files(tmp_path) == {3, 4, None}


@pytest.mark.filterwarnings("error:The erasure is complete only")
def test_erasure_deletes_own_stale_copies_and_reports_those_of_earlier_runs(
    spark, tmp_path
):
    table = RetainedActivity(spark, str(tmp_path))
    table.create(make_df(spark, ALL_ROWS), CUTOFF)
    table.erase(NEXT_CUTOFF)
    table.erase(date(2023, 11, 1))
    assert_rows(table.read(), RETAINED_ROWS)
    assert [erasure[1:4] for erasure in table.erasures()] == [
        (2, 3, 6),
        (1, 3, 3),
        (0, 0, 3),
    ]
    assert _read_user_ids_from_files(tmp_path) == {4, None}

    reopened_table = RetainedActivity(spark, str(tmp_path))
    with pytest.warns(IncompleteErasureError, match=table.erasures()[-1].copy):
        reopened_table.erase(date(2023, 11, 2))
    assert_rows(reopened_table.read(), [use(user=None)])
    assert_rows(spark.read.parquet(*reopened_table.leftovers()), RETAINED_ROWS)
