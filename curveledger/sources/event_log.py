"""The event log written by updates and read by reports, using the ``run_events`` schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, monotonically_increasing_id, struct

from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.tables import BatchLog


def event_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the event log stored at ``path``."""
    return BatchLog(spark, path, SCHEMAS["run_events"])


def log_events(
    log: BatchLog,
    batch_id: int,
    updates: DataFrame,
    events: Sequence[Column],
    **metadata
) -> None:
    """Append the non-null ``events``, in order, for each row of ``updates``. Retrying a batch is idempotent.

    ``updates`` must have ``curve_id``, ``update_id`` and ``event_ts`` columns. Event IDs increase monotonically across
    batches but are not consecutive.
    """
    first_event_id = _get_next_event_id(log)
    exploded_events = updates.select(
        "curve_id", "update_id", "event_ts", inline(array(*events))
    )
    event_rows = exploded_events.filter("event_type IS NOT NULL").select(
        (monotonically_increasing_id() + first_event_id).alias("event_id"),
        "curve_id",
        "event_type",
        "event_ts",
        struct("update_id", "flow_name").alias("origin"),
        "details",
    )
    log.append(batch_id, event_rows, first_event_id=first_event_id, **metadata)


def _get_next_event_id(log: BatchLog) -> int:
    max_event_id = (
        log.read_latest().agg(F.max("event_id")).first()[0] if log.batches() else None
    )
    return (
        log.latest_note().get("first_event_id", 1)
        if max_event_id is None
        else max_event_id + 1
    )
