"""Tests that history merges shuffle only to sort and write rows, however many curves have late-arriving data."""

import re
from datetime import date

import pytest

from curveledger.plans.history import build_yield_versions
from curveledger.session import configured
from curveledger.streaming.history import HistoryStore
from tests.builders import DAY, make_df, at_hour, recording_writes, collect_sorted

LAST_YEAR = date(2024, 1, 2)


def deliveries(spark, quotes):
    """Build observations from (curve ID, date, yield, file hour) tuples."""
    rows = [
        (
            curve_id,
            day,
            3.0,
            "3M",
            yield_pct,
            f"file-{hour}",
            at_hour(hour),
            at_hour(99),
        )
        for curve_id, day, yield_pct, hour in quotes
    ]
    return make_df(spark, "yield_observations", rows)


def test_merge_lookups_do_not_shuffle_versions_or_log(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.apply(
        0,
        deliveries(
            spark,
            [(curve_id, DAY, 4.0, hour) for curve_id in (1, 2, 3) for hour in (1, 3)],
        ),
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recording_writes() as writes:
        store.apply(1, deliveries(spark, [(1, DAY, 5.0, 2), (2, DAY, 5.0, 4)]))
    (plan,) = [plan for path, plan in writes if path.endswith("/history")]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert collect_sorted(
        store.versions.read(), "curve_id", "start_at", "yield_pct"
    ) == [
        (1, at_hour(1), 4.0),
        (1, at_hour(2), 5.0),
        (1, at_hour(3), 4.0),
        (2, at_hour(1), 4.0),
        (2, at_hour(4), 5.0),
        (3, at_hour(1), 4.0),
    ]


@pytest.mark.parametrize("lots", [1, 32])
def test_merge_preserves_versions_of_years_in_same_bucket(
    spark, tmp_path, monkeypatch, lots
):
    monkeypatch.setattr("curveledger.streaming.history._LOTS", lots)
    existing_quotes = [
        (curve_id, day, 4.0, hour)
        for curve_id in (None, *range(30))
        for day in (DAY, LAST_YEAR)
        for hour in (1, 3, 5)
    ]
    new_quotes = [
        (None, DAY, 5.0, 2),
        (1, DAY, 5.0, 5),
        (2, DAY, 5.0, 6),
        (3, DAY, 4.0, 7),
        (99, DAY, 5.0, 0),
    ]
    store = HistoryStore(spark, str(tmp_path))
    store.apply(0, deliveries(spark, existing_quotes))
    store.apply(1, deliveries(spark, new_quotes))
    assert collect_sorted(store.versions.read()) == collect_sorted(
        build_yield_versions(deliveries(spark, existing_quotes + new_quotes))
    )
