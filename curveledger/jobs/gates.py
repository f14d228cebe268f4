"""Jobs that apply data quality rules and record rejected data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, unix_micros, when

from curveledger.domain import LOAD_KEY, OBSERVATION_RULES, UPDATE_KEY
from curveledger.functions import events as log
from curveledger.operators import expectations
from curveledger.operators.expectations import Rule
from curveledger.operators.joins import salted_join
from curveledger.plans import runs
from curveledger.plans.feeds import malformed_lines
from curveledger.session import run_concurrently, materialize
from curveledger.sources.event_log import log_events
from curveledger.sources.tables import BatchLog, overwrite_table

OBSERVATION_FLOW = "long_rows"


def quarantine_malformed_lines(feed_files: DataFrame, folder: str) -> DataFrame:
    """Write malformed CSV lines to the ``malformed_lines`` table so they can be fixed upstream."""
    return overwrite_table(malformed_lines(feed_files), f"{folder}/malformed_lines")


def quarantine(df: DataFrame, rules: Sequence[Rule], folder: str) -> DataFrame:
    """Split rows into ``accepted`` and ``quarantine`` tables, write ``rule_counts``, and return the quarantined rows."""
    quarantined, *_ = run_concurrently(
        df.sparkSession,
        lambda: overwrite_table(
            expectations.filter_rejected(df, rules), f"{folder}/quarantine"
        ),
        lambda: overwrite_table(
            expectations.filter_accepted(df, rules), f"{folder}/accepted"
        ),
        lambda: overwrite_table(
            expectations.rule_counts(df, rules), f"{folder}/rule_counts"
        ),
    )
    return quarantined


def publish_validated_loads(
    observations: DataFrame, folder: str, rules: Sequence[Rule] = OBSERVATION_RULES
) -> DataFrame:
    """Publish each curve's loads in order until one violates a FAIL rule. Later loads are marked 'BLOCKED'.

    All loads are validated and recorded in ``updates`` with their rule violations before ``published`` is written.
    Returns the updates with their published row counts.
    """
    load_results = materialize(
        expectations.summarize_rules(observations, rules, LOAD_KEY), "load-verdicts"
    )
    failures = (
        load_results.filter("fatal_rows > 0")
        .groupBy("curve_id")
        .agg(F.min("ingested_at").alias("failed_at"))
    )
    failures = overwrite_table(failures, f"{folder}/failures")
    ingested_at = col("ingested_at")
    failed_at = col("failed_at")
    state = (
        when(ingested_at == failed_at, log.FAILED)
        .when(ingested_at > failed_at, log.BLOCKED)
        .otherwise(log.COMPLETED)
    )

    def with_state(df: DataFrame, *salt_cols: str) -> DataFrame:
        return salted_join(
            df, failures, ["curve_id"], ["ingested_at", *salt_cols], "left"
        ).withColumn("state", state)

    updates = overwrite_table(
        with_state(load_results).drop("failed_at"), f"{folder}/updates"
    )
    accepted = with_state(
        expectations.filter_accepted(observations, rules), "curve_date"
    )
    publishable = accepted.filter(col("state") == log.COMPLETED).select(
        observations.columns
    )
    published = overwrite_table(publishable, f"{folder}/published")
    counts = published.groupBy(*LOAD_KEY).agg(count("*").alias("published_rows"))
    return updates.join(counts, LOAD_KEY, "left").fillna(0, ["published_rows"])


def log_load_events(
    observations: DataFrame,
    event_log: BatchLog,
    batch_id: int,
    rules: Sequence[Rule] = OBSERVATION_RULES,
) -> None:
    """Validate each load independently and append its output row count, rule counts and final state to the event log."""
    updates = expectations.summarize_rules(observations, rules, LOAD_KEY).withColumns(
        {
            "update_id": concat(lit("load-"), unix_micros("ingested_at")),
            "event_ts": col("ingested_at"),
        }
    )
    rows_written = when(col("fatal_rows") == 0, col("accepted_rows")).otherwise(0)
    flow_event = log.build_flow_event(
        OBSERVATION_FLOW, rows_written, col("rule_counts")
    )
    log_events(
        event_log,
        batch_id,
        updates,
        [flow_event, log.build_final_event(col("broken_rules"))],
    )


def parse_load_events(events: DataFrame) -> DataFrame:
    """Parse events from ``log_load_events`` into one row per load and rule, with the load's state and rows written."""
    return (
        runs.expectation_results(events)
        .join(runs.update_totals(events), UPDATE_KEY)
        .select(
            "curve_id",
            col("started_at").alias("ingested_at"),
            "rule_name",
            "passed_records",
            "failed_records",
            runs.state_from_progress(col("progress")).alias("state"),
            "rows_written",
        )
    )
