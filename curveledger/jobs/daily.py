"""The daily job: ingest, refresh and report tasks that share data only through files and tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from curveledger.domain import MAX_AGE_DAYS, OBSERVATION_RULES
from curveledger.jobs.refresh import Ledger
from curveledger.jobs.report import build_reports, archive_reports, report
from curveledger.operators.expectations import Rule

_COUNT_COLUMNS = [
    "files_landed",
    "failed_files",
    "dropped_records",
    "warned_dates",
    "current_rows",
]


def open_ledger(
    spark: SparkSession,
    root: str,
    rules: Sequence[Rule] = OBSERVATION_RULES,
    namespace: str | None = None,
) -> Ledger:
    """Return a ``Ledger`` for the tables and landing folder under ``root``."""
    return Ledger(spark, f"{root}/tables", f"{root}/landing", rules, namespace)


def get_reports_folder(root: str) -> str:
    """Return the reports folder for the deployment at ``root``."""
    return f"{root}/reports"


def generate_update_reports(
    root: str,
    job_runs: DataFrame,
    environment: str,
    pages: bool = False,
    update_id: str | None = None,
) -> DataFrame:
    """Generate reports for each curve's latest update in the deployment at ``root``, or for ``update_id`` if given.

    A report for a specific update is archived with the run reports but does not replace the latest report.
    """
    ledger = open_ledger(job_runs.sparkSession, root)
    folder = get_reports_folder(root)
    if update_id is None:
        return report(
            ledger.updates.recent_events(),
            ledger.current.read(),
            job_runs,
            environment,
            folder,
            pages,
        )
    events = ledger.events.read().filter(col("origin.update_id") == update_id)
    reports = build_reports(events, ledger.current.read(), job_runs)
    return archive_reports(reports.filter("update_id IS NOT NULL"), environment, folder)


def run_daily_job(
    job_runs: DataFrame,
    feed_files: DataFrame,
    root: str,
    today: date,
    environment: str,
    max_age_days: int = MAX_AGE_DAYS,
    pages: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Run ingest, refresh and report as one update, and return a summary for each curve in ``job_runs``.

    The report is written even if an earlier task raises, to help diagnose the failure. A rerun revalidates the same
    files without adding raw rows or versions.
    """
    ledger = open_ledger(job_runs.sparkSession, root, namespace=namespace)
    previous_update_id = ledger.updates.current_id()
    try:
        landed_files = ledger.ingest(job_runs, feed_files).files
        ledger.refresh(today, max_age_days, own_files=landed_files)
    finally:
        # Skip the report if the start event was never logged, since it would describe the previous update.
        if ledger.updates.current_id() != previous_update_id:
            reports = generate_update_reports(root, job_runs, environment, pages)
    return _build_job_summary(reports, landed_files)


def _build_job_summary(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Build the per-curve summary. Totals and state come from the same event, so they are always consistent."""
    return (
        reports.filter("run_id IS NOT NULL")
        .select("curve_id", "totals.*", "state", "status")
        .join(
            landed_files.groupBy("curve_id").agg(count("*").alias("files_landed")),
            "curve_id",
            "left",
        )
        .fillna(0, _COUNT_COLUMNS)
        .select("curve_id", *_COUNT_COLUMNS, "latest_curve_date", "state", "status")
    )
