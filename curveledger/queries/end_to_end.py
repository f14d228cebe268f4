"""Queries that run the daily job and each of its tasks, from fetched payloads to the run report."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, map_entries, sort_array, transform

from curveledger.jobs import daily, ingest, pages, report, scheduled
from curveledger.operators.joins import salted_join
from curveledger.plans.feeds import column_usage
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_optional_table, read_table
from curveledger.streaming.raw_ingest import RawIngest
from curveledger.streaming.replay import split_by_arrival

TODAY = date(2025, 2, 15)
ENVIRONMENT = "dev"

# Number of incremental updates that the input is split into. The pipeline stops between updates.
UPDATES = 2


def ingest_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and land each run's yearly payloads, and report each run's progress.

    Returns one row per job run. A run stops at its first missing or invalid year, so that an error page never reaches
    the raw table; years already landed are retained.
    """
    job_runs = read_table(spark, data_dir, "job_runs")
    feed_files = read_table(spark, data_dir, "feed_files")
    return ingest.ingest(job_runs, feed_files, scratch_folder(spark, "landing")).runs


def _arrival_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return split_by_arrival(
        ingest.get_latest_valid_payloads(read_table(spark, data_dir, "feed_files")),
        "arrived_at",
        UPDATES,
    )


def _load_raw_table(spark: SparkSession, data_dir: str) -> RawIngest:
    """Land the valid payloads in arrival order and load them batch by batch into a new raw table."""
    root = scratch_folder(spark, "raw-ingest")
    job = RawIngest(spark, f"{root}/tables", f"{root}/landing")
    for files in _arrival_batches(spark, data_dir):
        job.landing.write(files)
        job.load_new_files()
    return job


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed file into the raw table once, and return the stored lines with their cells as 'name=value'.

    Returns one row per data line. Cells are mapped using their own file's header, so adding or reordering a maturity
    never shifts values into the wrong column.
    """
    formatted_cells = transform(
        map_entries("cells"), lambda cell: concat_ws("=", cell.key, cell.value)
    )
    return (
        _load_raw_table(spark, data_dir)
        .raw.read_cells()
        .withColumn("cells", sort_array(formatted_cells))
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files incrementally, and list the columns added to the raw table with their first use.

    Returns one row per cell column that has at least one value. This shows when a feed introduced a new maturity or an
    unexpected column.
    """
    return column_usage(_load_raw_table(spark, data_dir).raw.read_cells(by_column=True))


def refresh_all_layers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Refresh every layer as the files arrive, and return the final metrics with each curve's health.

    Returns one row per curve and date. The files are processed in several incremental updates, with the pipeline
    stopped in between. The result matches that of a single update over all files.
    """
    ledger = daily.open_ledger(spark, scratch_folder(spark, "refresh"))
    for files in _arrival_batches(spark, data_dir):
        ledger.landing.write(files)
        ledger.refresh(today)
    health = ledger.health.read().select("curve_id", "healthy")
    return salted_join(ledger.metrics.read(), health, ["curve_id"], ["curve_date"])


def _store_reports(
    spark: SparkSession, data_dir: str, environment: str, output_folder: str
) -> DataFrame:
    """Build and store run reports from the input tables. A missing event log or history is treated as empty."""
    events, history = (
        read_optional_table(spark, data_dir, name)
        for name in ("run_events", "yield_history")
    )
    return report.report(
        events,
        history,
        read_table(spark, data_dir, "job_runs"),
        environment,
        output_folder,
    )


def run_report(
    spark: SparkSession, data_dir: str, environment: str = ENVIRONMENT
) -> DataFrame:
    """Store each curve's run report and return its summary.

    Returns one row per curve, including curves with no events or no history. Only a completed update without flagged
    records is 'HEALTHY'.
    """
    return _store_reports(
        spark, data_dir, environment, scratch_folder(spark, "reports")
    ).select(report.SUMMARY_COLUMNS)


def report_pages(
    spark: SparkSession, data_dir: str, environment: str = ENVIRONMENT
) -> DataFrame:
    """Write each curve's run report as an HTML page with a chart, and list the pages.

    Returns two rows per curve: the page for its latest run, and the copy named 'latest'.
    """
    folder = scratch_folder(spark, "reports")
    written_pages = pages.write_pages(
        _store_reports(spark, data_dir, environment, folder), f"{folder}/pages"
    )
    return written_pages.select("curve_id", "run_id", "status", "path")


def daily_job(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the ingest, refresh and report tasks from empty directories, and summarise each curve.

    Returns one row per curve that has a job run. A curve fails if one of its files has an unparseable date or its data
    is stale. The other curves are still processed, and every curve gets a report.
    """
    job_runs = read_table(spark, data_dir, "job_runs")
    feed_files = read_table(spark, data_dir, "feed_files")
    return daily.run_daily_job(
        job_runs, feed_files, scratch_folder(spark, "daily-job"), today, ENVIRONMENT
    )


def scheduled_runs(
    spark: SparkSession, data_dir: str, environment: str = ENVIRONMENT
) -> DataFrame:
    """Replay all job runs in order against one deployment, and return each run's stored report.

    Returns one row per run, with the files it loaded and its curve's state afterwards. Runs are processed in batches,
    each building on the tables written by the previous batch. The result matches processing them one at a time.
    """
    root = scratch_folder(spark, "scheduled-runs")
    feed_files = read_table(spark, data_dir, "feed_files")
    ledger = daily.open_ledger(spark, root)
    folder = daily.get_reports_folder(root)
    for runs in split_by_arrival(
        read_table(spark, data_dir, "job_runs"), "started_at", UPDATES
    ):
        reports = scheduled.run_tasks(ledger, runs, feed_files, environment, folder)
    return (
        report.get_by_run_table(reports, folder)
        .read()
        .select("run_id", "curve_id", "totals.*", "state", "status")
    )
