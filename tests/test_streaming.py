"""Tests for failure recovery and out-of-order data in streaming jobs."""

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curveledger.queries import catalog, sql
from curveledger.sources import folders
from curveledger.streaming.curve_metrics import CurveMetrics
from curveledger.streaming.delivery_silences import DeliveryGapDetector
from curveledger.streaming.job import StreamJob
from curveledger.streaming.replay import split_by_arrival, replay
from curveledger.streaming.run_monitor import RunMonitor
from curveledger.streaming.typed_rows import RawToObservations
from tests.builders import DAY, make_df, at_hour, collect_sorted
from tests.comparison import assert_matches_sql

STREAMING_QUERIES = [
    "raw_to_observations",
    "history_maintenance",
    "refresh_all_layers",
    "resume_blocked_updates",
    "stream_curve_metrics",
    "stream_delivery_silences",
    "stream_revision_alerts",
    "stream_rule_windows",
    "stream_run_monitor",
]


@pytest.fixture
def stops(monkeypatch):
    """Fail each job's second batch once before each commit and once after the last, restarting the job each time.

    Return the injected failure points, keyed by job folder.
    """
    failure_points = defaultdict(list)
    in_second_batch = set()
    write_note = folders.write_note
    process = StreamJob._process_adaptively
    catch_up = StreamJob.catch_up

    def fail_once(job_folder, point):
        if point not in failure_points[job_folder]:
            failure_points[job_folder].append(point)
            raise ConnectionError("stopped by the test")

    def write_note_with_failure(spark, folder, note):
        for job_folder in filter(folder.startswith, in_second_batch.copy()):
            fail_once(job_folder, folder)
        write_note(spark, folder, note)

    def process_with_failure(job, batch, batch_id):
        if batch_id == 1:
            in_second_batch.add(job.folder)
        process(job, batch, batch_id)
        if batch_id == 1:
            in_second_batch.remove(job.folder)
            fail_once(job.folder, "checkpoint")

    def catch_up_with_retry(job, stream):
        try:
            catch_up(job, stream)
        except StreamingQueryException as error:
            if "stopped by the test" not in str(error):
                raise
            catch_up_with_retry(job, stream)

    monkeypatch.setattr(folders, "write_note", write_note_with_failure)
    monkeypatch.setattr(StreamJob, "_process_adaptively", process_with_failure)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_retry)
    return failure_points


def test_processing_is_exactly_once_across_restarts(spark, tables, stops, subtests):
    with ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
        futures = {
            name: pool.submit(catalog()[name], spark.newSession(), tables["odd"])
            for name in STREAMING_QUERIES
        }
    for name, future in futures.items():
        with subtests.test(name):
            assert_matches_sql(
                future.result().toArrow(), sql.statement(name), tables["odd"]
            )
    assert [len(points) >= 3 for points in stops.values()] == [True] * len(
        STREAMING_QUERIES
    )


def replay_rows(job, schema, *rows):
    replay(job, [make_df(job.spark, schema, rows)])


def list_files_by_partition(table):
    return {
        folder.name: set(folder.glob("*.parquet"))
        for folder in Path(table.path).glob("*=*")
    }


def test_split_by_arrival_preserves_rows_and_keeps_ties_in_one_batch(spark):
    df = make_df(spark, "arrival int", [(n,) for n in [*range(10), *[5] * 30]])
    batches = [collect_sorted(batch) for batch in split_by_arrival(df, "arrival")]
    assert sum(batches, []) == collect_sorted(df)
    assert sum((5,) in batch for batch in batches) == 1 < len(batches)


def test_file_with_invalid_date_is_rejected_and_reported(spark, tmp_path):
    job = RawToObservations(spark, str(tmp_path))
    schema = "curve_id bigint, date_text string, t_3_mo string, source_file string"
    schema += ", file_modified_at timestamp, ingested_at timestamp"
    lines = [
        ("03/06/2025", "4", "bad"),
        ("02/30/2025", "4", "bad"),
        ("03/06/2025", "5", "good"),
        ("Note", " ", "good"),
    ]
    replay_rows(job, schema, *[(1, *line, at_hour(0), at_hour(1)) for line in lines])
    assert collect_sorted(job.observations.read(), "source_file", "yield_pct") == [
        ("good", 5.0)
    ]
    assert collect_sorted(job.failed_files(), "source_file", "broken_rules") == [
        ("bad", ["valid_curve_date"])
    ]


def test_backfilled_date_updates_daily_change_in_later_year(spark, tmp_path):
    def make_10y_quote(day, pct):
        return 1, day, 120.0, "10Y", pct, "a", at_hour(0), at_hour(0)

    job = CurveMetrics(spark, str(tmp_path))
    first = date(2022, 1, 3)
    inserted = date(2023, 1, 3)
    last = date(2025, 1, 3)
    replay_rows(
        job, "yield_observations", make_10y_quote(first, 4.0), make_10y_quote(last, 5.0)
    )
    replay_rows(job, "yield_observations", make_10y_quote(inserted, 4.75))
    assert collect_sorted(job.metrics.read(), "curve_date", "change_1d_10y") == [
        (first, None),
        (inserted, 0.75),
        (last, 0.25),
    ]


def test_stale_deliveries_are_ignored_without_state_store(spark, tmp_path):
    def make_quote(months, pct, mtime):
        return 1, DAY, months, None, pct, "a", at_hour(mtime), at_hour(9)

    job = CurveMetrics(spark, str(tmp_path))
    replay_rows(job, "yield_observations", make_quote(120.0, 4.0, mtime=5))
    before = list_files_by_partition(job.metrics)
    replay_rows(
        job,
        "yield_observations",
        make_quote(120.0, 4.0, mtime=5),
        make_quote(120.0, 9.0, mtime=1),
    )
    assert before and list_files_by_partition(job.metrics) == before
    replay_rows(
        job,
        "yield_observations",
        make_quote(120.0, 9.0, mtime=2),
        make_quote(24.0, 4.5, mtime=2),
    )
    assert collect_sorted(job.metrics.read(), "y_10y", "y_2y", "curve_shape") == [
        (4.0, 4.5, "inverted")
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_open_gap_grows_over_time_without_rewriting_its_bucket(spark, tmp_path):
    def make_delivery(curve, hour):
        return hour, hour, curve, 2025, at_hour(hour), at_hour(hour), "Date"

    job = DeliveryGapDetector(spark, str(tmp_path))
    replay_rows(job, "feed_files", *[make_delivery(curve, 0) for curve in range(20)])
    before = list_files_by_partition(job.spells)
    replay_rows(job, "feed_files", make_delivery(0, 100))
    assert (
        sum(
            files != before[name]
            for name, files in list_files_by_partition(job.spells).items()
        )
        == 1
        < len(before)
    )
    assert collect_sorted(job.silences()) == [
        (curve, at_hour(0), None if curve else at_hour(100), 100.0)
        for curve in range(20)
    ]


def test_gap_stays_open_until_next_valid_delivery(spark, tmp_path):
    def make_delivery(hour, payload):
        return hour, hour, 1, 2025, at_hour(hour), at_hour(hour), payload

    job = DeliveryGapDetector(spark, str(tmp_path))
    replay_rows(
        job,
        "feed_files",
        make_delivery(0, "Date"),
        make_delivery(72, "Date"),
        make_delivery(150, "<html>"),
    )
    assert collect_sorted(job.silences()) == [(1, at_hour(72), None, 78.0)]
    replay_rows(job, "feed_files", make_delivery(200, "Date"))
    assert collect_sorted(job.silences()) == [(1, at_hour(72), at_hour(200), 128.0)]


def make_event(event_id, hour, update_id, event_type, details, curve=1):
    return (
        event_id,
        curve,
        event_type,
        at_hour(hour),
        {"update_id": update_id},
        json.dumps({event_type: details}),
    )


def test_early_counts_survive_totals_compaction_without_state_store(
    spark, tmp_path, stops
):
    flagged = {"data_quality": {"expectations": [{"failed_records": 2}]}}
    job = RunMonitor(spark, str(tmp_path), fold_after_batches=2)
    replay_rows(
        job,
        "run_events",
        *[
            make_event(curve, 0, "u", "flow_progress", flagged, curve)
            for curve in range(12)
        ]
    )
    replay_rows(job, "run_events", make_event(20, 1, "u", "flow_progress", flagged))
    assert (job.totals.superseded_through(), job.totals.read().count()) == (1, 12)

    before = list_files_by_partition(job.board)
    replay_rows(
        job,
        "run_events",
        make_event(21, 2, "u", "update_progress", {"state": "COMPLETED"}),
    )
    known_state_df = job.board.read().filter("state != 'UNKNOWN'")
    assert collect_sorted(known_state_df, "curve_id", "flagged_records", "status") == [
        (1, 4, "ATTENTION NEEDED")
    ]
    assert (
        sum(
            files != before[name]
            for name, files in list_files_by_partition(job.board).items()
        )
        == 1
        < len(before)
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_run_monitor_applies_late_counts_but_ignores_stale_state(spark, tmp_path):
    job = RunMonitor(spark, str(tmp_path))
    replay_rows(
        job,
        "run_events",
        make_event(1, 5, "new", "update_progress", {"state": "COMPLETED"}),
    )
    assert collect_sorted(job.board.read(), "update_id", "status") == [
        ("new", "HEALTHY")
    ]
    replay_rows(
        job,
        "run_events",
        make_event(2, 1, "old", "update_progress", {"state": "FAILED"}),
        make_event(
            3,
            4,
            "new",
            "flow_progress",
            {"data_quality": {"expectations": [{"failed_records": 2}]}},
        ),
    )
    assert collect_sorted(
        job.board.read(), "update_id", "state", "flagged_records"
    ) == [("new", "COMPLETED", 2)]
