"""Test a deployment's scoped runs, incremental refreshes, rebuilds and catalog tables. All feeds are synthetic."""

from datetime import date

import pytest

from curveledger.domain import observation_rules
from curveledger.jobs import scheduled
from curveledger.jobs.daily import open_ledger, get_reports_folder
from curveledger.jobs.refresh import Ledger
from curveledger.plans.runs import expectation_results
from curveledger.sources.landing import LandingZone
from tests.builders import DAY, make_df, at_hour, recording_writes, collect_sorted
from tests.odd_tables import write_tables
from tests.test_daily_job import run, read_reports

OUTCOME_COLUMNS = ["run_id", "totals.*", "state", "status"]

# Run 7 lands the 2024 file, then receives an error page. Run 5 runs next and also loads that file.
# Run 6 has an invalid date.
JOB_RUNS = [
    (7, 1, "dev", 2024, at_hour(1)),
    (5, 1, "dev", None, at_hour(2)),
    (6, 1, "dev", None, at_hour(3)),
]
FEED_FILES = [
    (1, 7, 1, 2024, at_hour(1), at_hour(1), "Date,2 Yr,10 Yr\n12/31/2024,4,99"),
    (2, 7, 1, 2025, at_hour(1), at_hour(1), "<html>"),
    (3, 5, 1, 2025, at_hour(2), at_hour(2), "Date,2 Yr,10 Yr\n03/06/2025,4,5"),
    (4, 6, 1, 2025, at_hour(3), at_hour(3), "Date,2 Yr\n02/30/2025,4"),
]
EXPECTED_REPORTS = [
    (5, 2, 0, 1, 1, 3, DAY, "COMPLETED", "ATTENTION NEEDED"),
    (6, 1, 1, 0, 1, 3, DAY, "FAILED", "ATTENTION NEEDED"),
    (7, 0, 0, 0, 0, 0, None, "FAILED", "ATTENTION NEEDED"),
]


def land_files(ledger, run_id, curve_ids, payload):
    files = [
        (curve_id, run_id, curve_id, 2025, at_hour(run_id), at_hour(run_id), payload)
        for curve_id in curve_ids
    ]
    ledger.landing.write(make_df(ledger.spark, "feed_files", files))


def get_derived_tables(ledger):
    return [
        ledger.history.versions,
        ledger.current,
        ledger.curve_days,
        ledger.metrics,
        ledger.curve_totals,
    ]


def test_batched_runs_each_report_their_own_outcome(spark, tmp_path):
    input_dfs = make_df(spark, "job_runs", JOB_RUNS), make_df(
        spark, "feed_files", FEED_FILES
    )
    reports_df = scheduled.run_tasks(
        open_ledger(spark, str(tmp_path)),
        *input_dfs,
        "dev",
        get_reports_folder(str(tmp_path)),
    )
    assert collect_sorted(reports_df, *OUTCOME_COLUMNS) == EXPECTED_REPORTS
    assert collect_sorted(
        read_reports(spark, str(tmp_path)), "run_id", "latest_curve_date"
    ) == [(6, DAY)]


def test_individual_runs_match_batched_runs_and_crashed_rerun_preserves_reports(
    spark, tmp_path, monkeypatch
):
    inputs = write_tables(tmp_path, {"job_runs": JOB_RUNS, "feed_files": FEED_FILES})
    root = f"{tmp_path}/root"
    assert (
        run(spark, "daily", inputs, root, "--run-id", "7", "--scheduler-attempt", "2")
        == 1
    )
    assert [
        path.parent.name for path in (tmp_path / "root/landing").rglob("*.csv")
    ] == ["run_7"]
    assert [
        run(spark, task, inputs, root, "--run-id", "5")
        for task in ("ingest", "refresh", "report")
    ] == [0, 0, 0]
    assert run(spark, "daily", inputs, root, "--run-id", "6", "--pages") == 1
    assert (
        collect_sorted(read_reports(spark, root, "by_run"), *OUTCOME_COLUMNS)
        == EXPECTED_REPORTS
    )

    monkeypatch.setattr(LandingZone, "write", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(spark, "daily", inputs, root, "--run-id", "5")
    assert collect_sorted(
        read_reports(spark, root, "by_run").filter("run_id = 5"), "state"
    ) == [("COMPLETED",), ("FAILED",)]
    assert collect_sorted(read_reports(spark, root), "run_id") == [(6,)]


def test_incremental_refresh_rewrites_only_affected_buckets(spark, tmp_path):
    ledger = open_ledger(spark, str(tmp_path))
    land_files(
        ledger, 1, range(40), "Date,10 Yr\n01/03/2023,3\n01/03/2024,4\n01/03/2025,5"
    )
    ledger.refresh(DAY)
    files_before = [
        set(table.read().inputFiles()) for table in get_derived_tables(ledger)
    ]
    land_files(ledger, 2, [0], "Date,10 Yr\n01/03/2024,4.5")
    ledger.refresh(DAY)
    replaced_files = [
        files - set(table.read().inputFiles())
        for files, table in zip(files_before, get_derived_tables(ledger))
    ]
    assert (list(map(len, files_before)), list(map(len, replaced_files))) == (
        [12, 12, 12, 12, 4],
        [1, 1, 1, 2, 1],
    )
    assert collect_sorted(
        ledger.metrics.read().filter("curve_id = 0"), "change_1d_10y"
    ) == [(None,), (0.5,), (1.5,)]

    with recording_writes() as writes:
        ledger.refresh(date(2025, 1, 4))
    query_plans = "".join(plan for _, plan in writes)
    assert [
        table for table in get_derived_tables(ledger) if table.path in query_plans
    ] == [ledger.curve_totals]
    assert (
        collect_sorted(ledger.health.read(), "row_count", "healthy") == [(3, True)] * 40
    )


def test_refresh_after_interrupted_rebuild_and_late_file_matches_fresh_load(
    spark, tmp_path, monkeypatch
):
    deliveries = {
        1: "03/06/2025,22,4",
        2: "02/30/2025,4,4",
        4: "03/06/2025,22,4\n01/02/2020,,30",
        3: "03/06/2025,21,5",
    }
    outdated = open_ledger(spark, f"{tmp_path}/a", observation_rules(5, 30))
    fresh = open_ledger(spark, f"{tmp_path}/b")
    for run_id, lines in deliveries.items():
        for ledger in [fresh] if run_id == 3 else [fresh, outdated]:
            land_files(ledger, run_id, [1], f"Date,2 Yr,10 Yr\n{lines}")
    fresh.refresh(DAY)
    outdated.refresh(DAY)

    rebuilt = open_ledger(spark, f"{tmp_path}/a")
    raw_files = rebuilt.raw.read().inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Ledger, "derive", lambda *_: 1 / 0)
        rebuilt.rebuild(DAY)
    land_files(rebuilt, 3, [1], f"Date,2 Yr,10 Yr\n{deliveries[3]}")
    rebuilt.refresh(DAY)

    def collect_tables(ledger):
        tables = [
            *get_derived_tables(ledger),
            ledger.health,
            ledger.history.log,
            ledger.file_verdicts,
        ]
        return [collect_sorted(table.read()) for table in tables]

    assert collect_tables(rebuilt) == collect_tables(fresh)
    assert rebuilt.raw.read([0]).inputFiles() == raw_files
    failed_rules_df = expectation_results(rebuilt.events.read()).filter(
        "update_id = 'update-2' AND verdict = 'FAIL'"
    )
    assert collect_sorted(failed_rules_df, "rule_name", "failed_records") == [
        ("valid_curve_date", 2),
        ("yield_in_range", 1),
    ]


def test_catalog_tables_reflect_refreshes_of_their_own_deployment(spark, tmp_path):
    live, other = (
        open_ledger(spark, f"{tmp_path}/{name}", namespace=name)
        for name in ("live", "other")
    )
    other.name_layers("other")
    for run_id, payload in enumerate(
        ["Date,10 Yr\n03/06/2025,5", "Date,2 Yr\n03/06/2025,5.5"]
    ):
        land_files(live, run_id, [1], payload)
        live.refresh(DAY)
        assert spark.table("live.history").count() == run_id + 1
    assert collect_sorted(spark.sql("SELECT curve_shape FROM live.daily_metrics")) == [
        ("inverted",)
    ]
    assert collect_sorted(spark.sql("SELECT t_2_yr FROM live.raw_rows")) == [
        (None,),
        ("5.5",),
    ]
    assert spark.table("live.events").count() == live.events.read().count()
    assert spark.table("other.daily_metrics").isEmpty()


def test_catalog_registration_does_not_drop_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable("taken.history")
    with pytest.raises(ValueError, match="is taken"):
        open_ledger(spark, str(tmp_path)).name_layers("taken")
    assert spark.table("taken.history").count() == 3
