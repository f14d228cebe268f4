"""Determine when each load can be published. A failed load blocks its curve until a corrected file arrives."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from curveledger.functions.events import BLOCKED, COMPLETED, CORRECTED, FAILED, RESUMED
from curveledger.operators.timeline import Running, Timeline

FILE_LOAD = ["curve_id", "source_file", "file_modified_at", "ingested_at"]


def resolve_loads(loads: DataFrame) -> DataFrame:
    """Add ``correction``, ``published_at`` and ``state`` based on ``broken_rules``. Requires all loads of each curve.

    A failed load is corrected by the first valid load ingested with the same file name and a later modification time.
    A valid load is published at the earliest time, at or after ingestion, when its curve has no uncorrected failures.
    """
    by_curve = Timeline(["curve_id"], "moment")
    resolved = by_curve.apply(
        loads,
        lambda df, timeline: _with_published_at(
            _with_correction(df, timeline), timeline
        ),
    )
    state = (
        when(
            _is_failed_load(),
            when(col("correction").isNull(), FAILED).otherwise(CORRECTED),
        )
        .when(col("published_at") == col("ingested_at"), COMPLETED)
        .when(col("published_at").isNotNull(), RESUMED)
        .otherwise(BLOCKED)
    )
    return resolved.select(
        *loads.columns, "correction", "published_at", state.alias("state")
    )


def _is_failed_load() -> Column:
    return size("broken_rules") > 0


def _negate_timestamp(timestamp_col: str) -> Column:
    return timestamp_micros(-unix_micros(timestamp_col))


def _with_correction(loads: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``correction`` by scanning each file name in descending modification time, failed loads first on ties."""
    file_name = substring_index("source_file", "/", -1)
    keyed = loads.withColumns(
        {
            "file_name": file_name,
            "moment": _negate_timestamp("file_modified_at"),
            "is_good": ~_is_failed_load(),
        }
    )
    first_valid_load = Running.min(
        when(col("is_good"), struct("ingested_at", "source_file", "file_modified_at"))
    )
    by_file_name = replace(
        timeline, keys=["curve_id", "file_name"], tie_break=["is_good"]
    )
    with_first_valid = by_file_name.running(keyed, first_good=first_valid_load)
    return with_first_valid.withColumn(
        "correction", when(_is_failed_load(), col("first_good"))
    )


def _with_published_at(loads: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``published_at`` by backfilling the next timestamp at which the running count of open failures is zero."""
    ingested_at = col("ingested_at")
    corrected_at = col("correction.ingested_at")
    is_blocking = _is_failed_load() & coalesce(corrected_at > ingested_at, lit(True))

    # Order events with the same timestamp as new failures, then resolved failures, then all other loads.
    load_event = struct(
        ingested_at.alias("moment"), is_blocking.cast("int").alias("change")
    )
    unblock_event = when(
        corrected_at > ingested_at,
        struct(corrected_at.alias("moment"), lit(-1).alias("change")),
    )
    events = loads.drop("moment").select(
        "*", inline(array_compact(array(load_event, unblock_event)))
    )
    events = events.withColumn("turn", array_position(lit([1, -1, 0]), col("change")))
    failure_counts = replace(timeline, tie_break=["turn"]).running(
        events, open_failures=Running.sum(col("change"))
    )

    next_unblocked_at = Running.min(when(col("open_failures") == 0, col("moment")))
    with_reverse_time = failure_counts.withColumn(
        "countdown", _negate_timestamp("moment")
    )
    backfilled = replace(timeline, at="countdown").running(
        with_reverse_time, free=next_unblocked_at
    )
    return backfilled.filter("change >= 0").withColumn(
        "published_at", when(~_is_failed_load(), col("free"))
    )
