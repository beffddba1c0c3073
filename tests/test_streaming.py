"""Tests that streaming results are independent of batching, arrival order and restarts."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from screentide.equivalents import get_equivalent_sql
from screentide.plans import inputs
from screentide.schemas import FEED_SCHEMA
from screentide.sources.tables import table_path
from screentide.streaming.alerts import ScreenTimeAlerts
from screentide.streaming.comparison import LiveComparison
from screentide.streaming.csv_ingest import CsvIngest
from screentide.streaming.current_activity import CurrentActivity
from screentide.streaming.followups import NotificationFollowups
from screentide.streaming.lateness import LateDeliveries
from screentide.streaming.live import read_feed
from screentide.streaming.sessions import LiveSessions
from screentide.streaming.top_apps import LiveRanking
from tests.comparing import assert_matches_sql, assert_rows, at, make_df, use
from tests.stopping import stopped_at_change

STREAMING_JOBS = {
    "stream_daily_comparison": LiveComparison,
    "stream_current_activity": CurrentActivity,
    "stream_sessions": LiveSessions,
    "stream_top_apps": LiveRanking,
    "stream_screen_time_alerts": ScreenTimeAlerts,
    "stream_late_rows": LateDeliveries,
    "stream_notification_followups": NotificationFollowups,
}


def _process_micro_batch(
    spark, job, batch_id: int, *rows: tuple, received_at: str = "2023-10-02 23:00"
) -> None:
    deliveries = [
        (100 * batch_id + i, at(received_at), *row) for i, row in enumerate(rows)
    ]
    job.take_batch(make_df(spark, deliveries, FEED_SCHEMA))


@pytest.mark.parametrize(
    ("name", "checkpoint"),
    [*((name, "new") for name in STREAMING_JOBS), ("stream_top_apps", "first")],
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, awkward_dir, tmp_path, name, checkpoint
):
    deliveries = pq.read_table(table_path(awkward_dir, "activity_feed"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, chunk in enumerate([deliveries[:300], deliveries[300:-3], deliveries[-3:]]):
        pq.write_table(chunk, landing_dir / f"{i}.parquet")
    lookup_args = (
        [inputs.categories(spark, awkward_dir)]
        if STREAMING_JOBS[name] is LiveComparison
        else []
    )

    def run_stream(checkpoint: str, files_per_batch: int):
        job = STREAMING_JOBS[name](spark, f"{tmp_path}/live", *lookup_args)
        feed_df = read_feed(spark, str(landing_dir), files_per_batch)
        job.start(feed_df, checkpoint=f"{tmp_path}/{checkpoint}").awaitTermination()
        return job.read()

    # The sixth change occurs in the second micro-batch, whether the job writes one table or two.
    with stopped_at_change(6):
        run_stream("first", 1)
    assert_matches_sql(run_stream(checkpoint, 3), get_equivalent_sql(name), awkward_dir)


def test_extreme_timestamps_each_fall_in_four_windows(spark, tmp_path):
    job = LiveRanking(spark, str(tmp_path))
    _process_micro_batch(
        spark, job, 0, use("0001-01-01 00:00"), use("9999-12-31 23:00")
    )
    assert job.read().count() == 8


def test_outlier_timestamp_does_not_trigger_full_session_scan(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    timestamps = (
        "2023-10-01 23:30",
        "2023-10-02 00:30",
        "2023-10-05 10:00",
        "2023-10-09 10:00",
    )
    _process_micro_batch(spark, job, 0, *map(use, timestamps))
    batch_df = make_df(spark, [use("1970-01-01 10:00"), use("2023-10-01 22:15")])
    assert job.days_within_reach(batch_df) == ["2023-10-02"]


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    _process_micro_batch(
        spark, job, 0, use("2023-10-01 23:00"), use("2023-10-02 02:00")
    )
    assert job.read().count() == 2
    with stopped_at_change(3):
        _process_micro_batch(spark, job, 1, use("2023-10-02 00:30"))
    _process_micro_batch(spark, job, 1, use("2023-10-02 00:30"))
    _process_micro_batch(spark, job, 2)
    assert_rows(
        job.read(), [(1, "A", at("2023-10-01 23:00"), at("2023-10-02 02:00"), 3, 30)]
    )


def test_alert_is_written_immediately_and_updated_by_late_events(spark, tmp_path):
    job = ScreenTimeAlerts(spark, str(tmp_path), limit=100)
    _process_micro_batch(spark, job, 0, use("2023-10-02 10:00", time=60))
    assert_rows(job.read(), [])
    _process_micro_batch(spark, job, 1, use("2023-10-02 15:00", time=40))
    assert_rows(job.read(), [(1, date(2023, 10, 2), at("2023-10-02 15:00"), 100)])
    _process_micro_batch(spark, job, 2, use("2023-10-02 08:00", time=50))
    assert_rows(job.read(), [(1, date(2023, 10, 2), at("2023-10-02 10:00"), 150)])


def test_late_deliveries_are_written_to_side_table_exactly_once(spark, tmp_path):
    job = LateDeliveries(spark, str(tmp_path))
    on_time_row = (1, at("2023-10-03 10:00"), *use())
    late_row = (2, at("2023-10-03 10:01"), *use())
    for _ in range(2):
        job.take_batch(make_df(spark, [on_time_row, late_row, late_row], FEED_SCHEMA))
    assert not list((tmp_path / "entries").rglob("*.parquet"))
    assert_rows(job.side_table(), [(*late_row, date(2023, 10, 2))])


def test_files_are_ingested_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_ingest():
        job = CsvIngest(spark, str(landing_dir), f"{tmp_path}/table")
        return job.catch_up().select("user_id", "gender", "day")

    (landing_dir / "1.csv").write_text("header\n2023-10-02 22:00:00,1,30-H,A,1,1,1,1\n")
    assert_rows(run_ingest(), [(1, "M", date(2023, 10, 3))])
    # Simulate a file copied in with an old modification time and a malformed line.
    (landing_dir / "2.csv").write_text("header\nsoon,2,30-f\n")
    os.utime(landing_dir / "2.csv", (1e9, 1e9))
    for _ in range(2):
        assert_rows(run_ingest(), [(1, "M", date(2023, 10, 3)), (2, "F", None)])
