"""Summaries of the event log."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.plans import runs
from curveledger.sources.inputs import read_table


def latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get each curve's latest update with its state, totals and status.

    Returns one row per curve with any event. The state may be non-terminal, and is 'UNKNOWN' if no event reports one.
    """
    return runs.latest_updates(read_table(spark, data_dir, "run_events")).drop(
        "progress", "last_completed_at"
    )


def expectation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the passed and failed record counts for each rule in each update.

    Returns one row per update, dataset and rule, numbered in report order, with a 'PASS' or 'FAIL' result.
    """
    return runs.expectation_results(read_table(spark, data_dir, "run_events"))


def rows_written_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rows written by each flow in each update.

    Returns one row per update and flow that reports a row count, numbered in report order.
    """
    return runs.rows_written_by_flow(read_table(spark, data_dir, "run_events"))


def update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each update's state, duration, flagged record count and overall status.

    Returns one row per update. A record that fails two rules is counted twice.
    """
    return runs.update_status(read_table(spark, data_dir, "run_events"))


def run_update_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match updates to the job runs that triggered them.

    Returns one row per job run. A run with no logged events shows 'UNKNOWN' instead of the state of an earlier run.
    """
    job_runs = read_table(spark, data_dir, "job_runs")
    events = read_table(spark, data_dir, "run_events")
    return runs.run_update_match(job_runs, events)


def rule_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's daily and weekly failure rate.

    Returns one row per rule and UTC day, aggregated across all curves.
    """
    return runs.rule_failure_trend(read_table(spark, data_dir, "run_events"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each curve's outages and their time to recovery.

    Returns one row per streak of consecutive failed updates. Updates that neither failed nor completed are ignored.
    """
    return runs.failure_streaks(read_table(spark, data_dir, "run_events"))


def flow_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag updates in which a flow's output row count deviates sharply from its recent baseline.

    Returns one row per flow and update whose count is below half or above twice the median of up to five previous
    updates.
    """
    return runs.flow_volume_anomalies(read_table(spark, data_dir, "run_events"))
