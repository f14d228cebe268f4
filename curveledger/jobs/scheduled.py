"""Ingest, refresh and report tasks for specific job runs. Individual and batched runs produce the same reports.

Each run attempt is logged as a separate update, ``run-<run_id>-<number>``, so a retry or later run never masks a
failure, and a run with no logged events never inherits another run's state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    datediff,
    format_string,
    lit,
    regexp_extract,
    struct,
    when,
)

from curveledger.domain import FILE_KEY, MAX_AGE_DAYS, METRIC_RULES, health_rules
from curveledger.functions import events as log
from curveledger.functions.instants import utc_date
from curveledger.jobs.ingest import IngestResult, ingest
from curveledger.jobs.refresh import Ledger
from curveledger.jobs.report import build_run_reports, store_run_reports
from curveledger.operators.expectations import merge_rule_summaries, summarize_rules
from curveledger.operators.joins import full_outer_join_all, sum_tables_by_key
from curveledger.plans import run_totals
from curveledger.plans.observations import file_count_columns
from curveledger.plans.runs import latest_progress
from curveledger.session import materialize, use_small_tasks
from curveledger.sources.layouts import filter_partitions_by_bucket

_RUN_COLUMNS = ["run_id", "curve_id", "started_at"]
_INGEST_FLOW = "ingest"


def run_tasks(
    ledger: Ledger,
    runs: DataFrame,
    feed_files: DataFrame,
    environment: str,
    reports_folder: str,
    max_age_days: int = MAX_AGE_DAYS,
    pages: bool = False,
) -> DataFrame:
    """Run ingest, refresh and report for ``runs`` and return the reports, which are stored even after an error."""
    try:
        ingest_runs(ledger, runs, feed_files)
        refresh_runs(ledger, runs, max_age_days)
    finally:
        reports = report_runs(ledger, runs, environment, reports_folder, pages)
    return reports


def ingest_runs(ledger: Ledger, runs: DataFrame, feed_files: DataFrame) -> IngestResult:
    """Start an update for each run and land only its files. Mark incomplete or errored runs as failed."""
    updates = runs.select(*_RUN_COLUMNS, _new_update_id(ledger).alias("update_id"))
    ledger.updates.log(_sort_runs(updates), [log.build_state_event(lit(log.RUNNING))])
    with ledger.updates.failing(_sort_runs(updates), _INGEST_FLOW):
        result = ingest(runs, feed_files, ledger.landing.folder)
        failed_runs = updates.join(
            result.runs.filter("outcome != 'complete'").drop("curve_id"), "run_id"
        )
        error = format_string(
            f"{_INGEST_FLOW}: the payload of %s is %s", "failed_year", "outcome"
        )
        ledger.updates.log(
            _sort_runs(failed_runs), [log.build_state_event(lit(log.FAILED), error)]
        )
    return result


def refresh_runs(
    ledger: Ledger, runs: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> None:
    """Load the curve's new files for each run whose ingest did not fail, and log the curve's state after that run.

    Freshness is evaluated as of the run's start date. A rerun is validated against the files it previously loaded.
    """
    if ledger.updates.progress("rebuilding"):
        raise RuntimeError(
            "A rebuild of this deployment has not finished. Run it again first."
        )
    state = col("progress.state")
    error = col("progress.error")
    should_refresh = ~coalesce(
        (state == log.FAILED) & error.startswith(f"{_INGEST_FLOW}:"), lit(False)
    )
    update_id = when(
        (state == log.RUNNING) | ~should_refresh, col("update_id")
    ).otherwise(_new_update_id(ledger))
    runs = get_latest_attempts(ledger, runs).withColumns(
        {"refreshes": should_refresh, "update_id": update_id}
    )
    runs = materialize(
        runs.join(run_totals.with_steps(runs.select(*_RUN_COLUMNS)), _RUN_COLUMNS),
        "runs",
    )
    with ledger.updates.failing(
        _sort_runs(runs.filter("refreshes")), "refresh"
    ), use_small_tasks(ledger.spark):
        progress = {}
        today = runs.filter("refreshes").agg(F.max(utc_date("started_at"))).first()[0]
        if today is not None:
            new_files = materialize(
                ledger.new_files(runs.filter("refreshes")), "new-files"
            )
            curves = materialize(ledger.known_curves(runs).distinct(), "curves")
            ledger.advance(
                run_totals.with_loading_run(new_files, runs),
                curves,
                today,
                max_age_days,
            )
            progress["reported_batch"] = max(ledger.raw.batches(), default=-1)
        stats = materialize(_figures(ledger, runs, max_age_days), "run-figures")
        ledger.updates.log(_sort_runs(stats), _build_run_events(), **progress)


def report_runs(
    ledger: Ledger, runs: DataFrame, environment: str, folder: str, pages: bool = False
) -> DataFrame:
    """Store and return a report on each run's latest attempt, keeping each curve's most recent one in ``latest``."""
    partitions = filter_partitions_by_bucket(
        ledger.current.partitions(), ledger.buckets.by_curve.touched_by(runs)
    )
    reports = build_run_reports(
        ledger.events.read(),
        get_latest_attempts(ledger, runs),
        ledger.current.read(partitions),
    )
    return store_run_reports(reports, environment, folder, pages)


def get_latest_attempts(ledger: Ledger, runs: DataFrame) -> DataFrame:
    """Return each run with the ``update_id`` and ``progress`` of its latest attempt, or nulls if it has none."""
    run_id = regexp_extract("origin.update_id", r"\Arun-(-?\d+)-", 1).try_cast("bigint")
    events = (
        ledger.events.read()
        .filter(col("origin.update_id").startswith("run-"))
        .withColumn("run_id", run_id)
    )
    return runs.select(*_RUN_COLUMNS).join(
        latest_progress(events, "run_id"), "run_id", "left"
    )


def _new_update_id(ledger: Ledger) -> Column:
    return format_string(f"run-%s-{ledger.updates.next_batch()}", "run_id")


def _sort_runs(runs: DataFrame) -> DataFrame:
    """Sort runs so that event IDs increase in run order, since all events in a batch share a timestamp."""
    return runs.orderBy("curve_id", "started_at", "run_id")


def _figures(ledger: Ledger, runs: DataFrame, max_age_days: int) -> DataFrame:
    """Compute each run's totals and the rule summaries for its files and its curve."""
    steps = runs.select(col("run_id").alias("loaded_by"), "run_id", "step")
    files = (
        ledger.manifest()
        .join(runs, "curve_id", "left_semi")
        .join(steps, "loaded_by", "left")
        .fillna(0, ["step"])
    )
    files = materialize(files, "run-files")
    history_log = ledger.history.log
    partitions = filter_partitions_by_bucket(
        ledger.history.versions.partitions(), ledger.buckets.by_curve.touched_by(runs)
    )
    states = run_totals.state_after_steps(
        runs, files, history_log.read(partitions=partitions)
    )
    states = materialize(runs.join(states, ["curve_id", "step"]), "run-states")

    age_days = datediff(utc_date("started_at"), "latest_curve_date")
    health = states.withColumns(
        {
            "row_count": col("current_rows"),
            "duplicate_keys": lit(0),
            "age_days": age_days,
        }
    )
    validations = ledger.file_verdicts.read().join(files.filter("step > 0"), FILE_KEY)
    result_struct = struct("rule_counts", "broken_rules")
    return full_outer_join_all(
        ["run_id"],
        states,
        sum_tables_by_key(
            ["run_id"],
            files.filter("step > 0").selectExpr("run_id", "1 AS files_loaded"),
            validations.select("run_id", *file_count_columns()),
        ),
        merge_rule_summaries(validations, ledger.rules, ["run_id"]).select(
            "run_id", result_struct.alias("observation_rules")
        ),
        summarize_rules(health, health_rules(max_age_days), ["run_id"]).select(
            "run_id", result_struct.alias("health_rules")
        ),
    ).fillna(0)


def _build_run_events() -> list[Column]:
    """Build the event expressions for a run from its row in ``_figures``. A run that skipped refresh stays failed."""
    (rule,), warning_count, totals = (
        METRIC_RULES,
        col("warned_dates"),
        struct(*log.TOTALS_FIELD_TYPES),
    )
    passed_count = (col("metric_rows") - warning_count).alias("passed_records")
    rule_counts = array(
        struct(
            lit(rule.name).alias("name"),
            passed_count,
            warning_count.alias("failed_records"),
        )
    )
    violated_rules = concat(
        coalesce("observation_rules.broken_rules", array()), "health_rules.broken_rules"
    )
    events = [
        log.build_flow_event(
            "long_rows", col("long_rows"), col("observation_rules.rule_counts")
        ),
        log.build_flow_event("daily_metrics", col("metric_rows"), rule_counts),
        log.build_flow_event("health", lit(1), col("health_rules.rule_counts")),
        log.build_final_event(violated_rules, totals),
    ]
    failure_event = log.build_state_event(
        lit(log.FAILED), col("progress.error"), totals
    )
    return [
        *(when(col("refreshes"), event) for event in events),
        when(~col("refreshes"), failure_event),
    ]
