"""Report task: summarize the latest update and the yield changes for each curve."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from curveledger.domain import UPDATE_KEY
from curveledger.functions.events import derive_overall_status
from curveledger.functions.headers import maturity_label
from curveledger.jobs.pages import write_pages
from curveledger.operators.joins import full_outer_join_all
from curveledger.operators.skew import max_per_key
from curveledger.plans import runs
from curveledger.plans.curves import compare_curves_on_dates, comparison_dates
from curveledger.session import run_concurrently, materialize
from curveledger.sources.layouts import CurveBuckets, make_daily_layout
from curveledger.sources.tables import PartitionedTable

SUMMARY_COLUMNS = [
    "curve_id",
    "run_id",
    "update_id",
    "state",
    "rows_written",
    "flagged_records",
    "status",
    "latest_curve_date",
    "comparison_curve_date",
]


def report(
    events: DataFrame,
    history: DataFrame,
    job_runs: DataFrame,
    environment: str,
    output_folder: str,
    pages: bool = False,
) -> DataFrame:
    """Write each curve's report to the ``latest`` and ``by_run`` tables and return the latest reports.

    ``by_run`` keeps one report per run and update, so a report is replaced only when the same update is reported
    again. Set ``pages`` to also write HTML pages.
    """
    reports = _add_report_metadata(
        build_reports(events, history, job_runs), environment
    )
    table = _get_latest_table(reports, output_folder)
    table.overwrite(reports)
    latest_reports = table.read()
    _upsert_by_run(latest_reports, output_folder)
    if pages:
        write_pages(latest_reports, f"{output_folder}/pages")
    return latest_reports


def store_run_reports(
    reports: DataFrame, environment: str, output_folder: str, pages: bool = False
) -> DataFrame:
    """Upsert reports into ``by_run`` and return them. Merge into ``latest``, keeping each curve's most recent run."""
    reports = archive_reports(reports, environment, output_folder)

    def keep_latest_per_curve(existing: DataFrame, new: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*new.columns), struct("run_started_at", "run_id", "generated_at")
        ).alias("report")
        return (
            existing.unionByName(new).groupBy("curve_id").agg(latest).select("report.*")
        )

    latest_table = _get_latest_table(reports, output_folder)
    latest_table.merge(uuid.uuid4().hex, reports, keep_latest_per_curve)
    if pages:
        write_pages(
            latest_table.read().join(reports, "run_id", "left_semi"),
            f"{output_folder}/pages",
        )
    return reports


def archive_reports(
    reports: DataFrame, environment: str, output_folder: str
) -> DataFrame:
    """Upsert reports into ``by_run`` and return them, without updating ``latest``."""
    reports = materialize(_add_report_metadata(reports, environment), "reports")
    _upsert_by_run(reports, output_folder)
    return reports


def get_by_run_table(reports: DataFrame, output_folder: str) -> PartitionedTable:
    """Return the table that stores ``reports`` by run and update."""
    layout = make_daily_layout("run_started_at", "run_day", sort_by=("run_id",))
    return PartitionedTable(
        reports.sparkSession, f"{output_folder}/by_run", reports.schema, layout
    )


def build_reports(
    events: DataFrame, history: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Build one report per ``curve_id`` in any input, with ``SUMMARY_COLUMNS``, three small arrays and any ``totals``.

    ``rule_results`` and ``flows`` describe the latest update regardless of its state, with one entry per rule and flow.
    ``points`` compares the latest curve with the one from about a month earlier, with one entry per maturity.
    ``history`` may contain only the current values. ``events`` and ``history`` are each scanned twice: once to select
    the updates or dates, and once to read their details.
    """
    is_current = col("end_at").isNull() if "end_at" in history.columns else lit(True)
    current_dates = history.select(
        "curve_id", when(is_current, col("curve_date")).alias("curve_date")
    )
    latest_updates, dates = run_concurrently(
        events.sparkSession,
        lambda: materialize(runs.latest_progress(events), "latest-updates"),
        lambda: materialize(comparison_dates(current_dates), "comparison-dates"),
    )
    report_data = full_outer_join_all(
        ["curve_id"],
        latest_updates,
        dates,
        max_per_key(job_runs, ["curve_id"], ["started_at", "run_id"]),
        runs.update_details(runs.filter_events_by_updates(events, latest_updates)).drop(
            "update_id"
        ),
        _collect_curve_points(history.filter(is_current), dates),
    )
    return _finalize_reports(report_data)


def build_run_reports(
    events: DataFrame, attempts: DataFrame, current: DataFrame
) -> DataFrame:
    """Build a report on each run's update in ``attempts``. Only a curve's latest run includes dates and points."""
    attempts = materialize(attempts, "attempts")
    latest_runs = max_per_key(attempts, ["curve_id"], ["started_at", "run_id"]).drop(
        "started_at"
    )
    dates = materialize(
        comparison_dates(current).join(latest_runs, "curve_id"), "comparison-dates"
    )
    curves = dates.join(_collect_curve_points(current, dates), "curve_id").drop(
        "curve_id"
    )
    details = runs.update_details(runs.filter_events_by_updates(events, attempts))
    return _finalize_reports(
        attempts.join(details, UPDATE_KEY, "left").join(curves, "run_id", "left")
    )


def _finalize_reports(report_data: DataFrame) -> DataFrame:
    column_mapping = {
        "latest_date": "latest_curve_date",
        "comparison_date": "comparison_curve_date",
    }
    return (
        report_data.fillna(0, ["rows_written", "flagged_records"])
        .withColumnsRenamed(column_mapping | {"started_at": "run_started_at"})
        .withColumn("state", runs.state_from_progress(col("progress")))
        .withColumn(
            "status", derive_overall_status(col("state"), col("flagged_records"))
        )
        .select(
            *SUMMARY_COLUMNS,
            "run_started_at",
            "rule_results",
            "flows",
            "points",
            "progress.totals",
        )
    )


def _add_report_metadata(reports: DataFrame, environment: str) -> DataFrame:
    return reports.withColumns(
        {"environment": lit(environment), "generated_at": current_timestamp()}
    )


def _get_latest_table(reports: DataFrame, output_folder: str) -> PartitionedTable:
    layout = CurveBuckets.of(reports.sparkSession, output_folder).by_curve
    return PartitionedTable(
        reports.sparkSession, f"{output_folder}/latest", reports.schema, layout
    )


def _upsert_by_run(reports: DataFrame, output_folder: str) -> None:
    table = get_by_run_table(reports, output_folder)
    if table.is_new():
        table.overwrite(reports)
    else:
        table.upsert(uuid.uuid4().hex, reports, ["curve_id", "run_id", "update_id"])


def _collect_curve_points(current: DataFrame, dates: DataFrame) -> DataFrame:
    points = _collect_sorted_structs(
        "maturity_months", "maturity_label", "latest_yield_pct", "comparison_yield_pct"
    ).alias("points")
    labelled = compare_curves_on_dates(current, dates).withColumn(
        "maturity_label", maturity_label(col("maturity_months"))
    )
    return labelled.groupBy("curve_id").agg(points)


def _collect_sorted_structs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))
