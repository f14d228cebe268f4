"""Column expressions for parsing and building event log records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get_json_object,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

# Event types, update states and overall statuses.
UPDATE_PROGRESS = "update_progress"
FLOW_PROGRESS = "flow_progress"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
BLOCKED = "BLOCKED"
RESUMED = "RESUMED"
CORRECTED = "CORRECTED"
UNKNOWN = "UNKNOWN"
HEALTHY = "HEALTHY"
ATTENTION_NEEDED = "ATTENTION NEEDED"

# Schema of each event type's JSON details, nested under a key named after the event type.
_UPDATE_PROGRESS_FIELDS = "state: string"
_FLOW_PROGRESS_FIELDS = """
    metrics: struct<num_output_rows: bigint>,
    data_quality: struct<
        expectations: array<struct<name: string, dataset: string, passed_records: bigint, failed_records: bigint>>
    >
"""

# Totals that this library adds to an update's final event: aggregates over the update's files, then over its curve.
TOTALS_FIELD_TYPES = {
    "files_loaded": "bigint",
    "failed_files": "bigint",
    "dropped_records": "bigint",
    "warned_dates": "bigint",
    "current_rows": "bigint",
    "latest_curve_date": "date",
}

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# from_json returns partial results on error and ignores trailing text, so validate separately. Wrap the text in an
# array with its hash as a sentinel: the hash is the second element only if the text is exactly one JSON value.
# Using the text's own hash prevents the input from spoofing the sentinel.
_IS_VALID_JSON_SQL = "get_json_object('[' || details || ',' || xxhash64(details) || ']', '$[1]') = string(xxhash64(details))"


def is_event_type(event_type: str) -> Column:
    """Check whether an event is of the given type."""
    return col("event_type") == event_type


def parse_update_state() -> Column:
    """Parse the state of an update_progress event. Returns null for other event types and invalid JSON."""
    return _parse_event_details(UPDATE_PROGRESS, _UPDATE_PROGRESS_FIELDS).state


def parse_update_progress() -> Column:
    """Parse an update_progress event into a struct of ``state``, ``error`` and ``totals``, each null if unavailable."""
    totals_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in TOTALS_FIELD_TYPES.items()
    )
    return struct(
        parse_update_state().alias("state"),
        get_json_object("details", "$.error").alias("error"),
        _parse_event_details(
            UPDATE_PROGRESS, f"totals: struct<{totals_schema}>"
        ).totals.alias("totals"),
    )


def parse_flow_progress() -> Column:
    """Parse the ``metrics`` and ``data_quality`` of a flow_progress event.

    Returns null for other event types and invalid JSON.
    """
    return _parse_event_details(FLOW_PROGRESS, _FLOW_PROGRESS_FIELDS)


def build_state_sql() -> str:
    """Build the SQL equivalent of ``parse_update_state`` for rows known to be update_progress events."""
    return (
        f"({_build_parse_details_sql(UPDATE_PROGRESS, _UPDATE_PROGRESS_FIELDS)}).state"
    )


def _parse_event_details(event_type: str, fields: str) -> Column:
    return when(
        is_event_type(event_type), expr(_build_parse_details_sql(event_type, fields))
    )


def _build_parse_details_sql(event_type: str, fields: str) -> str:
    parse_sql = f"from_json(details, '{event_type} struct<{fields}>', {_STRICT_JSON_OPTIONS}).{event_type}"
    return f"CASE WHEN {_IS_VALID_JSON_SQL} THEN {parse_sql} END"


def sum_failed_records(rule_results: Column) -> Column:
    """Sum ``failed_records`` over an array of rule results, treating null counts and a null array as 0."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(
            rule_results,
            zero,
            lambda acc, rule: acc + coalesce(rule.failed_records, zero),
        ),
        zero,
    )


def verdict(failed_records: Column) -> Column:
    """Return 'PASS' for a rule with no failures, otherwise 'FAIL'."""
    return when(failed_records != 0, "FAIL").otherwise("PASS")


def derive_overall_status(state: Column, flagged_records: Column) -> Column:
    """Return ``HEALTHY`` if the update completed with no flagged records, otherwise ``ATTENTION_NEEDED``."""
    return when((state == COMPLETED) & (flagged_records == 0), HEALTHY).otherwise(
        ATTENTION_NEEDED
    )


def derive_final_state(violated_rules: Column) -> Column:
    """Return ``FAILED`` if the update violated any FAIL rule, otherwise ``COMPLETED``."""
    return when(size(violated_rules) > 0, FAILED).otherwise(COMPLETED)


def build_flow_event(
    flow_name: str, rows_written: Column, rule_counts: Column | None = None
) -> Column:
    """Build a flow_progress event with the output row count and optional per-rule counts."""
    progress = [struct(rows_written.alias("num_output_rows")).alias("metrics")]
    if rule_counts is not None:
        results = transform(
            rule_counts, lambda rule: rule.withField("dataset", lit(flow_name))
        )
        progress.append(struct(results.alias("expectations")).alias("data_quality"))
    return _build_event(
        FLOW_PROGRESS, flow_name, struct(struct(*progress).alias(FLOW_PROGRESS))
    )


def build_state_event(
    state: Column, error: Column | None = None, totals: Column | None = None
) -> Column:
    """Build an update_progress event with the state and, if non-null, the error and totals (``TOTALS_FIELD_TYPES``)."""
    progress = struct(state.alias("state"), lit(totals).alias("totals")).alias(
        UPDATE_PROGRESS
    )
    return _build_event(
        UPDATE_PROGRESS,
        None,
        struct(progress, lit(error).cast("string").alias("error")),
    )


def build_final_event(violated_rules: Column, totals: Column | None = None) -> Column:
    """Build an update's final event. If any FAIL rules were violated, mark it failed and list them in the error."""
    error = when(
        size(violated_rules) > 0,
        concat(lit("broken rules: "), array_join(violated_rules, ", ")),
    )
    return build_state_event(derive_final_state(violated_rules), error, totals)


def _build_event(event_type: str, flow_name: str | None, details: Column) -> Column:
    return struct(
        lit(event_type).alias("event_type"),
        lit(flow_name).cast("string").alias("flow_name"),
        to_json(details).alias("details"),
    )
