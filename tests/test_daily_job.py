"""Test the daily job as a scheduler would run it, using a small synthetic feed."""

import sys
from datetime import date
from xml.etree import ElementTree

import pytest
from pyspark.errors import StreamingQueryException

from curveledger import cli
from curveledger.jobs.daily import (
    open_ledger,
    generate_update_reports,
    get_reports_folder,
    run_daily_job,
)
from curveledger.jobs.refresh import Ledger
from curveledger.jobs.report import report
from curveledger.plans import runs
from curveledger.queries.end_to_end import run_report
from curveledger.sources.inputs import read_table
from curveledger.sources.landing import LandingZone
from curveledger.streaming.history import HistoryStore
from tests.builders import DAY, make_df, at_hour, collect_sorted
from tests.odd_tables import write_tables

SOUND, BROKEN, SILENT = 1, 2, 3
FIRST_FILE = """Date,"1.5 Month","3 Mo","2 Yr","10 Yr","30 Yr"
03/06/2025,4.36,4.34,3.97,4.28,4.58
03/05/2025,,4.35,4.00,4.28,4.56
03/04/2025,,4.34,3.94,4.21,4.51
01/31/2025,,4.31,4.60,4.58,4.83
"""
REVISED_FILE = "Date,10 Yr,2 Yr\n03/05/2025,4.05,N/A\n"


def write_inputs(folder, revised=False):
    job_runs = [
        (curve_id, curve_id, "dev", None, at_hour(20))
        for curve_id in (SOUND, BROKEN, SILENT)
    ]
    files = [
        (1, SOUND, SOUND, 2025, at_hour(20), at_hour(20), FIRST_FILE),
        (
            2,
            BROKEN,
            BROKEN,
            2025,
            at_hour(20),
            at_hour(20),
            FIRST_FILE + "02/30/2025,,4,4,4,4\n",
        ),
    ]
    if revised:
        job_runs.append((9, SOUND, "dev", None, at_hour(44)))
        files.append((9, 9, SOUND, 2025, at_hour(44), at_hour(44), REVISED_FILE))
    return write_tables(folder, {"job_runs": job_runs, "feed_files": files})


def run(spark, command, inputs, root, *extra_args):
    options = cli.parse_options(
        [command, "--inputs", inputs, "--root", root, *extra_args]
    )
    return options.run(spark, options)


def read_reports(spark, root, table="latest"):
    return spark.read.parquet(f"{get_reports_folder(root)}/{table}")


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory):
    """Run the first daily job of a new deployment and return its input and root folders."""
    inputs = write_inputs(tmp_path_factory.mktemp("inputs"))
    root = str(tmp_path_factory.mktemp("root"))
    assert (
        run(
            spark,
            "daily",
            inputs,
            root,
            "--today",
            "2025-03-10",
            "--environment",
            "<prod>",
            "--pages",
        )
        == 1
    )
    return inputs, root


def test_computes_metrics_for_valid_feed(spark, first_day):
    metrics_df = open_ledger(spark, first_day[1]).metrics.read()
    assert collect_sorted(metrics_df) == [
        (
            SOUND,
            date(2025, 1, 31),
            4.31,
            4.60,
            4.58,
            4.83,
            -0.02,
            0.27,
            "inverted",
            None,
        ),
        (SOUND, date(2025, 3, 4), 4.34, 3.94, 4.21, 4.51, 0.27, -0.13, "normal", -0.37),
        (SOUND, date(2025, 3, 5), 4.35, 4.00, 4.28, 4.56, 0.28, -0.07, "normal", 0.07),
        (SOUND, date(2025, 3, 6), 4.34, 3.97, 4.28, 4.58, 0.31, -0.06, "normal", 0.0),
    ]


def test_health_checks_cover_every_expected_curve(spark, first_day):
    assert collect_sorted(open_ledger(spark, first_day[1]).health.read()) == [
        (SOUND, 17, DAY, 0, 4, True, True, True, True),
        (BROKEN, 0, None, 0, None, False, True, False, False),
        (SILENT, 0, None, 0, None, False, True, False, False),
    ]


def test_event_log_lists_violated_rules_for_failed_updates(spark, first_day):
    progress_df = (
        open_ledger(spark, first_day[1])
        .events.read_latest()
        .filter("event_type = 'update_progress'")
    )
    assert collect_sorted(
        progress_df.selectExpr(
            "curve_id", "get_json_object(details, '$.error') AS error"
        )
    ) == [
        (SOUND, None),
        (BROKEN, "broken rules: valid_curve_date, not_empty, fresh_data"),
        (SILENT, "broken rules: not_empty, fresh_data"),
    ]


def test_report_contains_flows_rule_results_and_both_curves(spark, first_day):
    healthy_report, failed_report, _ = (
        read_reports(spark, first_day[1]).orderBy("curve_id").collect()
    )
    assert (
        healthy_report.status,
        healthy_report.latest_curve_date,
        healthy_report.comparison_curve_date,
    ) == ("HEALTHY", DAY, date(2025, 1, 31))
    expected_flows = {
        "raw_rows": 4,
        "long_rows": 17,
        "history": 17,
        "current_values": 17,
        "daily_metrics": 4,
        "health": 1,
    }
    assert dict(healthy_report.flows) == expected_flows
    assert [result.verdict for result in healthy_report.rule_results] == ["PASS"] * 7
    assert healthy_report.points[:2] == [
        (1.5, "1.5M", 4.36, None),
        (3.0, "3M", 4.34, 4.31),
    ]
    assert (
        "long_rows",
        "valid_curve_date",
        "FAIL",
        17,
        4,
    ) in failed_report.rule_results


def test_html_report_is_well_formed_and_plots_both_curves(first_day):
    page = ElementTree.parse(
        f"{get_reports_folder(first_day[1])}/pages/curve_{SOUND}/latest.html"
    )
    assert "HEALTHY" in page.findtext(".//h1")
    assert "in <prod>" in page.findtext(".//p")
    assert [
        len(page.findall(f".//g[@class='{series}']/circle"))
        for series in ("latest", "comparison")
    ] == [5, 4]


def test_rerun_leaves_data_unchanged_and_revision_adds_one_version(spark, tmp_path):
    inputs = write_inputs(tmp_path)
    root = f"{tmp_path}/root"
    ledger = open_ledger(spark, root)

    def list_data_files():
        return [
            table.read().inputFiles()
            for table in (ledger.raw, ledger.history.versions, ledger.metrics)
        ]

    run(spark, "daily", inputs, root, "--today", "2025-03-13")
    files_before = list_data_files()
    run(spark, "daily", inputs, root, "--today", "2025-03-14")
    assert list_data_files() == files_before
    statuses_df = runs.update_status(ledger.events.read()).filter(f"curve_id = {SOUND}")
    assert collect_sorted(statuses_df, "update_id", "state") == [
        ("update-0", "COMPLETED"),
        ("update-1", "FAILED"),
    ]

    write_inputs(tmp_path, revised=True)
    for command, *extra_args in (
        ["ingest"],
        ["refresh", "--today", "2025-03-14", "--max-age-days", "8"],
        ["report"],
    ):
        run(spark, command, inputs, root, *extra_args)
    assert collect_sorted(
        ledger.history.versions.read().dropna(), "yield_pct", "end_at"
    ) == [(4.28, at_hour(44))]
    revised_df = ledger.metrics.read().filter("curve_date >= DATE '2025-03-05'")
    assert collect_sorted(revised_df, "curve_shape", "change_1d_10y") == [
        ("flat", -0.16),
        ("normal", 0.23),
    ]
    run_reports_df = read_reports(spark, root, "by_run").filter(f"curve_id = {SOUND}")
    assert collect_sorted(
        run_reports_df, "run_id", "update_id", "state", "flagged_records"
    ) == [
        (SOUND, "update-0", "COMPLETED", 0),
        (SOUND, "update-1", "FAILED", 1),
        (9, "update-2", "COMPLETED", 1),
    ]
    assert (
        ledger.events.read().groupBy("event_id").count().filter("count > 1").isEmpty()
    )


def test_error_is_logged_and_reported_and_next_run_recovers(
    spark, tmp_path, monkeypatch
):
    inputs = write_inputs(tmp_path)
    root = f"{tmp_path}/root"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HistoryStore, "apply", lambda *_: 1 / 0)
        run(spark, "daily", inputs, root, "--today", "2025-03-10")
    assert collect_sorted(read_reports(spark, root), "state") == [("FAILED",)] * 3

    run(spark, "daily", inputs, root, "--today", "2025-03-10")
    assert collect_sorted(
        read_reports(spark, root).filter("status = 'HEALTHY'"), "curve_id"
    ) == [(SOUND,)]
    assert open_ledger(spark, root).raw.read().count() == 9


def test_crashed_ingest_is_reported_as_new_failed_update(spark, tmp_path, monkeypatch):
    inputs = write_inputs(tmp_path)
    root = f"{tmp_path}/root"
    run(spark, "daily", inputs, root, "--today", "2025-03-10")
    write_inputs(tmp_path, revised=True)
    monkeypatch.setattr(LandingZone, "write", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(spark, "daily", inputs, root, "--today", "2025-03-10")
    previous_df = generate_update_reports(
        root,
        read_table(spark, inputs, "job_runs").filter("run_id < 9"),
        "dev",
        update_id="update-0",
    )
    outcome_columns = ["run_id", "update_id", "state", "status"]
    curve_filter = f"curve_id = {SOUND}"
    assert collect_sorted(previous_df.filter(curve_filter), *outcome_columns) == [
        (SOUND, "update-0", "COMPLETED", "HEALTHY")
    ]
    latest_df = read_reports(spark, root).filter(curve_filter)
    assert collect_sorted(latest_df, *outcome_columns) == [
        (9, "update-1", "FAILED", "ATTENTION NEEDED")
    ]


def test_rerun_preserves_failed_file_and_dropped_record_counts(spark, tmp_path):
    job_runs_df = make_df(
        spark,
        "job_runs",
        [
            (curve_id, curve_id, "dev", 2024, at_hour(20))
            for curve_id in (SOUND, BROKEN)
        ],
    )
    payloads = [
        (SOUND, 2024, "Date,2 Yr\n01/02/2024,99"),
        (BROKEN, 2024, "Date,2 Yr\n02/30/2024,4"),
    ]
    payloads += [(curve_id, 2025, FIRST_FILE) for curve_id in (SOUND, BROKEN)]
    files = [
        (n, curve_id, curve_id, year, at_hour(20), at_hour(20), text)
        for n, (curve_id, year, text) in enumerate(payloads)
    ]
    for _ in range(2):
        assert collect_sorted(
            run_daily_job(
                job_runs_df,
                make_df(spark, "feed_files", files),
                str(tmp_path),
                DAY,
                "dev",
            )
        ) == [
            (SOUND, 2, 0, 1, 0, 17, DAY, "COMPLETED", "ATTENTION NEEDED"),
            (BROKEN, 2, 1, 0, 0, 17, DAY, "FAILED", "ATTENTION NEEDED"),
        ]


def test_killed_refresh_is_reported_as_running(spark, tmp_path, monkeypatch):
    inputs = write_inputs(tmp_path)
    root = f"{tmp_path}/root"
    run(spark, "refresh", inputs, root)
    monkeypatch.setattr(Ledger, "advance", lambda *_: sys.exit())
    with pytest.raises(SystemExit):
        run(spark, "refresh", inputs, root)
    run(spark, "report", inputs, root)
    assert (
        collect_sorted(read_reports(spark, root), "update_id", "state")
        == [("update-1", "RUNNING")] * 3
    )


def test_processes_externally_landed_files_without_input_tables(spark, tmp_path):
    run_folder = tmp_path / "landing/curve_1/run_manual"
    run_folder.mkdir(parents=True)
    (run_folder / "rates 2025.csv").write_text(FIRST_FILE)
    (run_folder / "empty.csv").touch()
    for args in (["refresh", "--today", "2025-03-10"], ["report"]):
        options = cli.parse_options([*args, "--root", str(tmp_path)])
        assert options.run(spark, options) == 0
    assert collect_sorted(
        read_reports(spark, str(tmp_path)), "curve_id", "run_id", "status"
    ) == [(1, None, "HEALTHY")]


def test_missing_event_log_and_history_are_treated_as_empty(spark, tmp_path):
    make_df(spark, "job_runs", [(5, SOUND, "dev", None, at_hour(0))]).write.parquet(
        f"{tmp_path}/job_runs.parquet"
    )
    expected = (SOUND, 5, None, "UNKNOWN", 0, 0, "ATTENTION NEEDED", None, None)
    assert collect_sorted(run_report(spark, str(tmp_path))) == [expected]


def test_reporting_twice_keeps_one_report_per_curve_and_run(spark, tables, tmp_path):
    input_dfs = [
        read_table(spark, tables["odd"], name)
        for name in ("run_events", "yield_history", "job_runs")
    ]
    for environment in ("first", "second"):
        latest_df = report(*input_dfs, environment, get_reports_folder(str(tmp_path)))
    id_columns = ["curve_id", "run_id", "environment"]
    assert collect_sorted(
        read_reports(spark, str(tmp_path), "by_run"), *id_columns
    ) == collect_sorted(latest_df, *id_columns)


def test_cli_writes_named_query_output(spark, first_day, tmp_path):
    options = cli.parse_options(
        [
            "query",
            "payload_audit",
            "--inputs",
            first_day[0],
            "--output",
            f"{tmp_path}/audit",
        ]
    )
    assert options.run(spark, options) == 0
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/audit"), "verdict", "data_lines"
    ) == [("valid", 4), ("valid", 5)]
