"""Event log queries for update state, data quality results, row volumes and outages.

An update is one refresh of one curve's tables. Events are aggregated per update before any further processing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from curveledger.domain import UPDATE_KEY
from curveledger.functions import events as log
from curveledger.functions.instants import SECONDS_PER_HOUR, seconds_between, utc_date
from curveledger.operators.skew import max_per_key
from curveledger.operators.timeline import Running, Timeline

# An update is matched to a job run that started at most this many seconds before it.
RUN_MATCH_SECONDS = SECONDS_PER_HOUR

# A flow's volume is compared with the median of up to five previous updates. At least three are required.
BASELINE_UPDATES = 5
MIN_BASELINE_UPDATES = 3
ANOMALY_FACTOR = 2


def _parse_events(events: DataFrame) -> DataFrame:
    """Flatten event origin and details into columns. Each event's JSON is parsed once, and only if needed."""
    parsed_df = events.withColumns(
        {"state": log.parse_update_state(), "flow": log.parse_flow_progress()}
    )
    return parsed_df.selectExpr(
        "*",
        "origin.update_id",
        "origin.flow_name",
        "flow.metrics.num_output_rows AS output_rows",
        "flow.data_quality.expectations AS rule_results",
    )


def _flow_events(events: DataFrame) -> DataFrame:
    return _parse_events(events.filter(log.is_event_type(log.FLOW_PROGRESS)))


def _explode_rule_results(events: DataFrame) -> DataFrame:
    """Return one row per rule result. The outer explode stops Catalyst re-parsing the JSON to filter empty arrays."""
    exploded_df = _flow_events(events).select(
        "*", posexplode_outer("rule_results").alias("place", "entry")
    )
    return exploded_df.filter("place IS NOT NULL").select(
        *UPDATE_KEY, "event_ts", "entry.*"
    )


def _position(*order_cols: str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*UPDATE_KEY).orderBy(*order_cols))
        .alias("position")
    )


def state_from_progress(progress: Column) -> Column:
    """Return an update's state from its latest progress event: null if unparseable, 'UNKNOWN' if there is no event."""
    return when(progress.isNull(), log.UNKNOWN).otherwise(progress.state)


def latest_progress(events: DataFrame, key_col: str = "curve_id") -> DataFrame:
    """Return the ``update_id`` and ``progress`` of the latest progress event per ``key_col``, or nulls if it has none.

    Only that event's JSON is parsed.
    """
    event = struct(
        "event_ts",
        "event_id",
        "event_type",
        col("origin.update_id").alias("update_id"),
        "details",
    )
    latest_df = events.groupBy(key_col).agg(
        F.max(when(log.is_event_type(log.UPDATE_PROGRESS), event)).alias("newest")
    )
    progress = when(col("event_id").isNotNull(), log.parse_update_progress())
    return latest_df.select(key_col, "newest.*").select(
        key_col, "update_id", progress.alias("progress")
    )


def filter_events_by_updates(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the events that belong to the given updates."""
    keyed_df = events.withColumn("update_id", col("origin.update_id"))
    return keyed_df.join(updates, UPDATE_KEY, "left_semi").select(events.columns)


def update_details(events: DataFrame) -> DataFrame:
    """Aggregate each update's ``rule_results`` and ``flows`` (sorted arrays, null if empty) and totals in one pass."""

    def build_entry(
        is_rule: bool, dataset: Column, name: Column, passed: Column, failed: Column
    ) -> Column:
        fields = {
            "is_rule": is_rule,
            "dataset": dataset,
            "name": name,
            "passed": passed,
            "failed": failed,
        }
        return struct(*[lit(value).alias(field) for field, value in fields.items()])

    def listed(condition: Column, **fields: Column) -> Column:
        collected = collect_list(
            when(
                condition,
                struct(*[value.alias(name) for name, value in fields.items()]),
            )
        )
        return when(size(collected) > 0, sort_array(collected))

    def build_rule_entry(rule: Column) -> Column:
        return build_entry(
            True, rule.dataset, rule["name"], rule.passed_records, rule.failed_records
        )

    flow_entry = build_entry(False, None, col("flow_name"), col("output_rows"), None)
    entries = concat(
        array(flow_entry),
        coalesce(transform("rule_results", build_rule_entry), array()),
    )
    is_rule, name, passed, failed = map(col, ("is_rule", "name", "passed", "failed"))
    totals_df = (
        _flow_events(events)
        .select(*UPDATE_KEY, inline(entries))
        .groupBy(*UPDATE_KEY, is_rule, "dataset", name)
        .agg(F.sum(passed).alias("passed"), F.sum(failed).alias("failed"))
    )
    rule_fields = {
        "rule_name": name,
        "verdict": log.verdict(failed),
        "passed_records": passed,
        "failed_records": failed,
    }
    return totals_df.groupBy(*UPDATE_KEY).agg(
        listed(is_rule, dataset=col("dataset"), **rule_fields).alias("rule_results"),
        F.sum(failed).alias("flagged_records"),
        listed(
            ~is_rule & passed.isNotNull(), flow_name=name, rows_written=passed
        ).alias("flows"),
        F.sum(when(~is_rule, passed)).alias("rows_written"),
    )


def update_totals(events: DataFrame) -> DataFrame:
    """Return one row per curve and ``update_id`` (including null), using a single aggregation.

    ``progress`` is the update's latest progress event, as a struct that sorts by timestamp.
    """
    progress = when(
        log.is_event_type(log.UPDATE_PROGRESS), struct("event_ts", "event_id", "state")
    )
    return (
        _parse_events(events)
        .withColumn("flagged_records", log.sum_failed_records(col("rule_results")))
        .groupBy(*UPDATE_KEY)
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("last_event_at"),
            F.max(progress).alias("progress"),
            F.max(when(col("state") == log.COMPLETED, col("event_ts"))).alias(
                "last_completed_at"
            ),
            coalesce(F.sum("output_rows"), lit(0)).alias("rows_written"),
            F.sum("flagged_records").alias("flagged_records"),
        )
    )


def merge_update_totals(partial_totals_df: DataFrame) -> DataFrame:
    """Merge partial ``update_totals`` from several batches of events into overall totals."""
    return partial_totals_df.groupBy(*UPDATE_KEY).agg(
        F.min("started_at").alias("started_at"),
        *[
            F.max(name).alias(name)
            for name in ("last_event_at", "progress", "last_completed_at")
        ],
        *[F.sum(name).alias(name) for name in ("rows_written", "flagged_records")],
    )


def _aggregate_updates(events: DataFrame) -> DataFrame:
    return update_totals(events).filter("update_id IS NOT NULL")


def latest_update_per_curve(totals_df: DataFrame) -> DataFrame:
    """Return each curve's latest update from ``update_totals``, with its status and the curve's last completion time.

    The latest update is the one with the most recent progress event, regardless of state. If its ID is null, its
    counts are reported as 0.
    """
    has_update_id = col("update_id").isNotNull()
    count_cols = [
        when(has_update_id, col(name)).alias(name)
        for name in ("rows_written", "flagged_records")
    ]
    latest = F.max(
        when(col("progress").isNotNull(), struct("progress", "update_id", *count_cols))
    )
    return (
        totals_df.groupBy("curve_id")
        .agg(
            latest.update_id.alias("update_id"),
            latest.progress.alias("progress"),
            state_from_progress(latest.progress).alias("state"),
            coalesce(latest.rows_written, lit(0)).alias("rows_written"),
            coalesce(latest.flagged_records, lit(0)).alias("flagged_records"),
            F.max("last_completed_at").alias("last_completed_at"),
        )
        .withColumn(
            "status", log.derive_overall_status(col("state"), col("flagged_records"))
        )
    )


def latest_updates(events: DataFrame) -> DataFrame:
    """Return the latest update for each curve in an event log."""
    return latest_update_per_curve(update_totals(events))


def update_status(events: DataFrame) -> DataFrame:
    """Return each update's state, duration, flagged record count and overall status."""
    state = state_from_progress(col("progress"))
    return _aggregate_updates(events).select(
        *UPDATE_KEY,
        "started_at",
        seconds_between("started_at", "last_event_at").alias("duration_seconds"),
        state.alias("state"),
        "flagged_records",
        log.derive_overall_status(state, col("flagged_records")).alias("status"),
    )


def expectation_results(events: DataFrame) -> DataFrame:
    """Return passed and failed record counts per update and rule, with a report position and verdict."""
    return (
        _explode_rule_results(events)
        .filter("update_id IS NOT NULL")
        .groupBy(*UPDATE_KEY, "dataset", col("name").alias("rule_name"))
        .agg(
            F.sum("passed_records").alias("passed_records"),
            F.sum("failed_records").alias("failed_records"),
        )
        .select(
            *UPDATE_KEY,
            _position("dataset", "rule_name"),
            "dataset",
            "rule_name",
            "passed_records",
            "failed_records",
        )
        .withColumn("verdict", log.verdict(col("failed_records")))
    )


def _flow_volumes(events: DataFrame) -> DataFrame:
    output_rows = col("output_rows")
    return (
        _flow_events(events)
        .filter("update_id IS NOT NULL")
        .groupBy(*UPDATE_KEY, "flow_name")
        .agg(
            F.sum(output_rows).alias("rows_written"),
            count(output_rows).alias("batches"),
            F.min(when(output_rows.isNotNull(), col("event_ts"))).alias(
                "first_batch_at"
            ),
        )
        .filter("batches > 0")
    )


def rows_written_by_flow(events: DataFrame) -> DataFrame:
    """Return the number of rows and batches written per update and flow, with a report position."""
    return _flow_volumes(events).select(
        *UPDATE_KEY, _position("flow_name"), "flow_name", "rows_written", "batches"
    )


def flow_volume_anomalies(events: DataFrame) -> DataFrame:
    """Find updates where a flow wrote less than half ('drop') or more than twice ('surge') its rolling median."""
    volumes_df = Timeline(
        ["curve_id", "flow_name"], "first_batch_at", ["update_id"]
    ).look_back(
        _flow_volumes(events).filter("flow_name IS NOT NULL"),
        BASELINE_UPDATES,
        recent=lambda window: collect_list("rows_written").over(
            window.rowsBetween(-BASELINE_UPDATES, -1)
        ),
    )
    sorted_volumes = sort_array("recent")
    sample_size = size("recent")
    median = (
        get(sorted_volumes, shiftright(sample_size - 1, 1)) / 2
        + get(sorted_volumes, shiftright(sample_size, 1)) / 2
    )
    rows_written = col("rows_written")
    baseline = col("baseline_rows")
    direction = when(rows_written < baseline / ANOMALY_FACTOR, "drop").when(
        rows_written > baseline * ANOMALY_FACTOR, "surge"
    )
    return (
        volumes_df.filter(sample_size >= MIN_BASELINE_UPDATES)
        .select(
            "curve_id",
            "flow_name",
            "update_id",
            "rows_written",
            median.alias("baseline_rows"),
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def run_update_match(job_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Match each job run to the updates it triggered. A run that logged no events gets the state 'UNKNOWN'."""
    deduped_runs_df = max_per_key(job_runs, ["curve_id", "started_at"], ["run_id"])
    starts_df = deduped_runs_df.select(
        "curve_id", "started_at", struct("started_at", "run_id").alias("run")
    ).unionByName(
        _aggregate_updates(events).select(*UPDATE_KEY, "started_at", "progress"),
        allowMissingColumns=True,
    )
    # Runs have a null update_id and nulls sort first, so a run precedes an update with the same start timestamp.
    matched_df = Timeline(["curve_id"], "started_at", ["update_id"]).running(
        starts_df, latest_run=Running.max(col("run"))
    )
    is_within_tolerance = (
        seconds_between("latest_run.started_at", "started_at") <= RUN_MATCH_SECONDS
    )
    run_summary_df = (
        matched_df.filter(col("update_id").isNotNull() & is_within_tolerance)
        .groupBy(col("latest_run.run_id").alias("run_id"))
        .agg(
            count("*").alias("updates"),
            F.max(struct("started_at", "update_id", "progress")).alias("last"),
        )
    )
    return job_runs.join(run_summary_df, "run_id", "left").select(
        "run_id",
        "curve_id",
        coalesce("updates", lit(0)).alias("updates"),
        "last.update_id",
        state_from_progress(col("last.progress")).alias("state"),
    )


def rule_failure_trend(events: DataFrame) -> DataFrame:
    """Compute each rule's daily (UTC) and rolling seven-day failure rates across all curves."""
    passed = col("passed_records")
    failed = col("failed_records")
    window_7d = (
        Window.partitionBy("rule_name").orderBy("day_number").rangeBetween(-6, 0)
    )
    return (
        _explode_rule_results(events)
        .filter("name IS NOT NULL")
        .groupBy(
            col("name").alias("rule_name"), utc_date("event_ts").alias("event_date")
        )
        .agg(
            coalesce(F.sum(passed), lit(0)).alias("passed_records"),
            coalesce(F.sum(failed), lit(0)).alias("failed_records"),
            count_distinct(when(failed > 0, col("curve_id"))).alias("failing_curves"),
        )
        .withColumns(
            {
                "failure_rate": try_divide(failed, passed + failed),
                "day_number": unix_date("event_date"),
            }
        )
        .withColumn(
            "failure_rate_7d",
            try_divide(
                F.sum(failed).over(window_7d), F.sum(passed + failed).over(window_7d)
            ),
        )
        .drop("day_number")
    )


def failure_streaks(events: DataFrame) -> DataFrame:
    """Find each curve's outages: streaks of consecutive failed updates, lasting until the next completed update."""
    finished_df = (
        _aggregate_updates(events)
        .select(*UPDATE_KEY, "progress.*")
        .filter(col("state").isin(log.FAILED, log.COMPLETED))
    )
    return (
        Timeline(["curve_id"], "event_ts", ["event_id"])
        .runs(finished_df, ["state"], first=["update_id"])
        .filter(col("state") == log.FAILED)
        .select(
            "curve_id",
            col("update_id").alias("first_update_id"),
            col("start_at").alias("failed_at"),
            col("length").alias("failed_updates"),
            col("end_at").alias("recovered_at"),
            seconds_between("start_at", "end_at").alias("outage_seconds"),
        )
    )
