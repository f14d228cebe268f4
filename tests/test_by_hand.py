"""Check hand-calculated results to catch bugs shared by a query and its SQL equivalent.

All rows are synthetic, including the malformed JSON.
"""

from datetime import date

import pytest

from curveledger.jobs import gates, publish
from curveledger.plans import curves, feeds, revisions, runs, signals
from curveledger.queries.loading import long_view
from curveledger.streaming.history import HistoryMaintenance
from curveledger.streaming.load_gate import LoadGate
from curveledger.streaming.replay import replay
from curveledger.streaming.revision_alerts import RevisionAlerts
from curveledger.streaming.rule_windows import WindowedRuleCounts
from tests.builders import DAY, make_current_history, make_df, at_hour, collect_sorted
from tests.odd_tables import write_tables


def make_observations(spark, *rows):
    """Build ten-year observations for curve 1 from (date, yield, file, modified hour, ingested hour) tuples."""
    full_rows = [
        (1, day, 120.0, "10Y", pct, source_file, at_hour(modified), at_hour(ingested))
        for day, pct, source_file, modified, ingested in rows
    ]
    return make_df(spark, "yield_observations", full_rows)


def versions(spark, *rows):
    """Build the yield history for curve 1 from (date, maturity months, yield, start, end) tuples."""
    return make_df(
        spark,
        "yield_history",
        [
            (1, day, months, "", pct, "a", *validity)
            for day, months, pct, *validity in rows
        ],
    )


def payloads(spark, *texts):
    return make_df(
        spark,
        "feed_files",
        [(n, n, 1, 2025, at_hour(n), at_hour(n), text) for n, text in enumerate(texts)],
    )


def test_state_is_null_unless_details_are_exactly_one_json_value(spark):
    body = '{"update_progress":{"state":"COMPLETED"}}'
    texts = [
        body,
        f" {body}\n",
        *(body + suffix for suffix in ("]", "] junk", ",0]", ",0", ",", "}", body)),
        body[:-1],
        "",
    ]
    events = [
        (n, n, "update_progress", at_hour(0), {"update_id": "u"}, text)
        for n, text in enumerate(texts)
    ]
    states = collect_sorted(
        runs.update_status(make_df(spark, "run_events", events)), "curve_id", "state"
    )
    assert [state for _, state in states] == ["COMPLETED"] * 2 + [None] * 9


def test_cells_that_fail_validation_are_not_pending(spark, tmp_path):
    lines = [
        ("03/03/2025", "4", "a"),
        ("03/04/2025", "N/A", "a"),
        ("03/05/2025", "99", "a"),
    ]
    lines += [("03/06/2025", "4", "failed"), ("02/30/2025", "4", "failed")]
    raw_rows = [
        (1, day, None, cell, *[None] * 7, source_file, at_hour(0), at_hour(0))
        for day, cell, source_file in lines
    ]
    assert collect_sorted(
        long_view(spark, write_tables(tmp_path, {"raw_yields": raw_rows}))
    ) == [(1, 3.0, 1, date(2025, 3, 3))]


def test_detects_collision_between_headers_for_same_maturity(spark):
    collisions_df = feeds.header_collisions(
        payloads(spark, "Date,12 Mo,1-YR,T 12 mo,2 Yr\nx,4.1,4.1,4.10\ny,1, 1 ")
    )
    assert collect_sorted(collisions_df) == [(0, 12.0, ["12 Mo", "1-YR", "T 12 mo"], 1)]


def test_truncated_delivery_reports_missing_dates(spark):
    full_payload = "Date\n03/06/2025\n03/05/2025\n03/04/2025"
    truncated_df = feeds.truncated_deliveries(
        payloads(spark, full_payload, "Date\n03/06/2025\n03/0", full_payload)
    )
    assert collect_sorted(truncated_df) == [
        (1, 1, 2025, 0, 2, date(2025, 3, 4), date(2025, 3, 5))
    ]


def test_zero_and_forward_rates(spark):
    history_df = make_current_history(spark, [(1, DAY, 6.0, 4.0), (1, DAY, 12.0, 6.0)])
    # The discount factors are 1 / 1.02 and (1 - 0.03 / 1.02) / 1.03.
    assert collect_sorted(
        curves.zero_curve_bootstrap(history_df),
        "maturity_months",
        "discount_factor",
        "zero_pct",
    ) == [
        pytest.approx((6, 0.980392, 4.0), abs=1e-5),
        pytest.approx((12, 0.942319, 6.030301), abs=1e-5),
    ]
    forwards = collect_sorted(
        curves.forward_rates(history_df), "from_months", "to_months", "forward_pct"
    )
    assert forwards == [pytest.approx((0, 6, 4.0)), pytest.approx((6, 12, 8.080808))]


@pytest.mark.parametrize(
    ("day", "expected"), [(2, []), (3, [(4.0,)]), (5, [(4.0,)]), (6, [(5.0,), (6.0,)])]
)
def test_snapshot_returns_latest_curve_as_of_cutoff(spark, day, expected):
    history_df = make_current_history(
        spark, [(1, date(2025, 3, 3), 3.0, 4.0), (1, DAY, 3.0, 5.0), (1, DAY, 6.0, 6.0)]
    )
    assert (
        collect_sorted(
            curves.latest_curves(history_df, date(2025, 3, day)), "yield_pct"
        )
        == expected
    )


def test_timeline_retains_signal_superseded_by_revision(spark):
    ten_year_rows = [
        (DAY, 120.0, 3.5, at_hour(2), at_hour(5)),
        (DAY, 120.0, 4.5, at_hour(5), None),
    ]
    assert collect_sorted(
        signals.signal_timeline(
            versions(spark, (DAY, 24.0, 4.0, at_hour(1), None), *ten_year_rows)
        )
    ) == [
        (1, at_hour(2), at_hour(5), "inverted", DAY, -0.5),
        (1, at_hour(5), None, "normal", DAY, 0.5),
    ]


def test_counts_revisions_by_lookback_years(spark):
    recent_rows = [(DAY, 3.0, float(n), at_hour(n), None) for n in range(4)]
    old_rows = [
        (date(2023, 1, 3), 3.0, pct, at_hour(n), None)
        for n, pct in enumerate([1.0, 1.0, 2.0])
    ]
    assert collect_sorted(
        revisions.revision_horizon(versions(spark, *recent_rows, *old_rows))
    ) == [(1, 0, 3, 0.75), (1, 2, 1, 1.0)]


def test_publish_jobs_write_validation_results(spark, tmp_path):
    stale_row = (2, date(2025, 1, 2), 24.0, 4.0)
    history_df = make_current_history(
        spark, [(1, DAY, 24.0, 4.0), (1, DAY, 120.0, 5.0), stale_row, stale_row]
    )
    publish.publish_health(history_df, history_df, str(tmp_path), DAY)
    updates = collect_sorted(spark.read.parquet(f"{tmp_path}/health_updates"))
    assert updates == [
        (1, "COMPLETED", []),
        (2, "FAILED", ["unique_keys", "fresh_data"]),
    ]
    publish.publish_metrics(history_df, str(tmp_path))
    counts = collect_sorted(spark.read.parquet(f"{tmp_path}/metric_rules"))
    assert counts == [(1, "has_10y_and_2y", 1, 0), (2, "has_10y_and_2y", 0, 1)]


def test_quality_gate_reports_violated_rule(spark, tmp_path):
    loads = [
        (DAY, 4.0, "a", 1, 1),
        (DAY, 99.0, "a", 1, 1),
        (None, 4.0, "b", 2, 2),
        (DAY, 4.0, "c", 3, 3),
    ]
    updates_df = gates.publish_validated_loads(
        make_observations(spark, *loads), str(tmp_path)
    )
    assert collect_sorted(
        updates_df, "ingested_at", "state", "broken_rules", "published_rows"
    ) == [
        (at_hour(1), "COMPLETED", [], 1),
        (at_hour(2), "FAILED", ["valid_curve_date"], 0),
        (at_hour(3), "BLOCKED", [], 0),
    ]


def test_blocked_loads_are_published_when_correction_arrives(spark, tmp_path):
    job = LoadGate(spark, str(tmp_path))
    blocked_df = make_observations(
        spark,
        (None, 4.0, "1/x", 1, 1),
        (DAY, 4.0, "2/y", 2, 2),
        (DAY, 4.0, "3/x", 1, 3),
    )
    corrected_df = make_observations(
        spark,
        (DAY, 99.0, "4/x", 4, 4),
        (None, 4.0, "5/y", 5, 5),
        (DAY, 4.0, "6/x", 6, 5),
    )
    replay(job, [blocked_df, corrected_df])
    assert collect_sorted(
        job.outcomes(), "source_file", "state", "published_at", "published_rows"
    ) == [
        ("1/x", "CORRECTED", None, 0),
        ("2/y", "RESUMED", at_hour(4), 1),
        ("3/x", "RESUMED", at_hour(4), 1),
        ("4/x", "COMPLETED", at_hour(4), 0),
        ("5/y", "FAILED", None, 0),
        ("6/x", "BLOCKED", None, 0),
    ]
    corrected_loads_df = job.loads.read().filter("state = 'CORRECTED'")
    assert collect_sorted(
        corrected_loads_df, "broken_rules", "correction.source_file"
    ) == [(["valid_curve_date"], "4/x")]


def test_history_maintenance_counts_rejected_rows(spark, tmp_path):
    job = HistoryMaintenance(spark, str(tmp_path))
    replay(
        job,
        [
            make_observations(
                spark,
                (DAY, 4.0, "a", 1, 1),
                (DAY, 99.0, "a", 1, 1),
                (None, None, "a", 1, 1),
            )
        ],
    )
    expected = [
        (1, "known_maturity", 3, 0),
        (1, "valid_curve_date", 2, 1),
        (1, "yield_in_range", 1, 2),
    ]
    assert collect_sorted(job.rule_counts.read()) == expected


def test_alerts_only_when_revision_from_newer_file_reaches_threshold(spark, tmp_path):
    job = RevisionAlerts(spark, str(tmp_path))
    revisions_df = make_observations(
        spark,
        (DAY, 4.04, "small", 2, 2),
        (DAY, 9.0, "late", 0, 3),
        (DAY, 4.09, "large", 4, 4),
    )
    replay(job, [make_observations(spark, (DAY, 4.0, "first", 1, 1)), revisions_df])
    assert collect_sorted(job.alerts.read()) == [
        (1, DAY, 120.0, at_hour(4), "large", 4.04, 4.09, 0.05)
    ]


def test_replayed_file_is_counted_once_per_sliding_window(spark, tmp_path):
    job = WindowedRuleCounts(spark, str(tmp_path))
    replay(job, [make_observations(spark, (DAY, 99.0, "a", 1, 1))])
    job.compact()
    replay(
        job, [make_observations(spark, (DAY, 99.0, "a", 1, 2), (DAY, 4.0, "b", 6, 2))]
    )
    expected = [
        (at_hour(-18), 1, 1.0),
        (at_hour(-12), 2, 0.5),
        (at_hour(-6), 2, 0.5),
        (at_hour(0), 2, 0.5),
        (at_hour(6), 1, 0.0),
    ]
    assert (
        collect_sorted(job.windows(), "window_start", "observations", "violation_rate")
        == expected
    )
