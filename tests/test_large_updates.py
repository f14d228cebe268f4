"""Tests that an update loaded in several micro-batches rewrites the history only once."""

import pytest
from pyspark.errors import StreamingQueryException

from curveledger.jobs.daily import open_ledger
from curveledger.plans.runs import rows_written_by_flow
from curveledger.streaming.history import HistoryStore
from tests.builders import DAY, make_df, at_hour, recording_writes, collect_sorted


def land_files(ledger, *hours):
    """Write a synthetic landing file for each hour, using the hour as the yield value."""
    files = [
        (
            hour,
            hour,
            1,
            2025,
            at_hour(hour),
            at_hour(hour),
            f"Date,3 Mo\n03/06/2025,{hour}",
        )
        for hour in hours
    ]
    ledger.landing.write(make_df(ledger.spark, "feed_files", files))


def published_rows(ledger):
    flow_counts_df = rows_written_by_flow(ledger.events.read_latest())
    return collect_sorted(
        flow_counts_df.filter("flow_name = 'long_rows'"), "rows_written"
    )


def test_multi_batch_update_writes_history_once(spark, tmp_path):
    ledger = open_ledger(spark, str(tmp_path))
    land_files(ledger, 1, 2, 3)
    with recording_writes() as writes:
        ledger.load_new_files(files_per_batch=1)
        ledger.refresh(DAY)
    assert len(ledger.raw.batches()) >= 3
    assert [path for path, _ in writes].count(ledger.history.versions.path) == 1
    assert collect_sorted(ledger.history.versions.read(), "yield_pct") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]
    assert published_rows(ledger) == [(3,)]


def test_failed_merge_is_retried_before_newer_batches(spark, tmp_path, monkeypatch):
    ledger = open_ledger(spark, str(tmp_path))
    land_files(ledger, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HistoryStore, "apply", lambda *_: 1 / 0)
        ledger.load_new_files(files_per_batch=1)

    ledger = open_ledger(spark, str(tmp_path))
    land_files(ledger, 2)
    ledger.refresh(DAY)
    for table in (ledger.history.log, ledger.history.versions):
        assert collect_sorted(table.read(), "yield_pct") == [(1.0,), (2.0,), (3.0,)]
    assert published_rows(ledger) == [(3,)]
