"""Data quality checks at row, update and table level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curveledger.domain import (
    FILE_KEY,
    LOAD_KEY,
    MAX_AGE_DAYS,
    METRIC_RULES,
    OBSERVATION_RULES,
    OBSERVATION_KEY,
)
from curveledger.functions.yields import is_finite
from curveledger.jobs import gates, publish
from curveledger.operators import expectations
from curveledger.plans import health
from curveledger.plans.current import current_rows
from curveledger.plans.metrics import curve_metrics
from curveledger.session import scratch_folder
from curveledger.sources.event_log import event_log
from curveledger.sources.inputs import read_table

TODAY = date(2025, 1, 17)


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily metric rows that pass and violate the warn rule, per curve.

    Warn rules count violations without dropping rows.
    """
    metrics = curve_metrics(current_rows(read_table(spark, data_dir, "yield_history")))
    return expectations.rule_counts(metrics, METRIC_RULES, ["curve_id"])


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that pass every rule.

    A predicate that evaluates to null counts as a violation. Duplicate rows are preserved.
    """
    return expectations.filter_accepted(
        read_table(spark, data_dir, "yield_observations"), OBSERVATION_RULES
    )


def expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files rejected by a fail rule, with the rules they violate.

    Returns one row per curve and file.
    """
    summary = expectations.summarize_rules(
        read_table(spark, data_dir, "yield_observations"), OBSERVATION_RULES, FILE_KEY
    )
    return summary.filter("fatal_rows > 0").select(
        *FILE_KEY, "input_rows", "fatal_rows", "broken_rules"
    )


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected observations with their failed rules. Non-finite yields are returned as null.

    Returns one row per rejected observation, including duplicates. Every input row goes to either the accepted table
    or the quarantine table.
    """
    observations = read_table(spark, data_dir, "yield_observations")
    rejected = gates.quarantine(
        observations, OBSERVATION_RULES, scratch_folder(spark, "quarantine")
    )
    finite_yield = when(is_finite(col("yield_pct")), col("yield_pct")).alias(
        "yield_pct"
    )
    return rejected.select(
        *OBSERVATION_KEY,
        finite_yield,
        "source_file",
        "file_modified_at",
        "failed_rules",
        "action"
    )


def update_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each curve's updates until one violates a fail rule.

    Returns one row per curve and load. The failed load publishes nothing, and later loads are 'BLOCKED' to prevent
    out-of-order publication.
    """
    updates = gates.publish_validated_loads(
        read_table(spark, data_dir, "yield_observations"),
        scratch_folder(spark, "fail-gate"),
    )
    return updates.select(
        *LOAD_KEY, "input_rows", "fatal_rows", "state", "published_rows"
    )


def emit_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each update's state, rows written and rule counts, and read them back from the event log.

    Returns one row per curve, load and rule. The log uses the schema that the run report expects.
    """
    events = event_log(spark, scratch_folder(spark, "events"))
    gates.log_load_events(
        read_table(spark, data_dir, "yield_observations"), events, batch_id=0
    )
    return gates.parse_load_events(events.read())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that have more than one current row.

    Returns one row per key, with its row count and whether the yields conflict.
    """
    return health.duplicate_keys(
        current_rows(read_table(spark, data_dir, "yield_history"))
    )


def table_health(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute size, duplicate and freshness metrics for each curve's current values.

    Returns one row per curve that has current values. No thresholds are applied and nothing is written.
    """
    return health.table_health(
        health.curve_days(current_rows(read_table(spark, data_dir, "yield_history"))),
        today,
    )


def health_gate(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Check that each curve's current values are present, unique and fresh.

    Returns one row per curve, including curves with a job run but no values. An unhealthy curve fails only its own
    update.
    """
    history = read_table(spark, data_dir, "yield_history")
    job_runs = read_table(spark, data_dir, "job_runs")
    return publish.publish_health(
        history, job_runs, scratch_folder(spark, "health"), today, max_age_days
    )
