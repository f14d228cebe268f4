"""Streaming jobs, backfilled from the input tables in several micro-batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.domain import FILE_KEY
from curveledger.plans.blocking import FILE_LOAD
from curveledger.queries.history import VERSION_COLUMNS
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_table
from curveledger.streaming.curve_metrics import CurveMetrics
from curveledger.streaming.delivery_silences import DeliveryGapDetector
from curveledger.streaming.history import HistoryMaintenance
from curveledger.streaming.load_gate import LoadGate
from curveledger.streaming.replay import split_by_arrival, split_by_group, replay
from curveledger.streaming.revision_alerts import RevisionAlerts
from curveledger.streaming.rule_windows import WindowedRuleCounts
from curveledger.streaming.run_monitor import RunMonitor
from curveledger.streaming.typed_rows import RawToObservations


def raw_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into typed observations, enforcing the fail and drop rules.

    Returns one row per published cell. A file with an unparseable date is rejected entirely; in other files, only
    cells with an invalid yield are dropped.
    """
    job = RawToObservations(spark, scratch_folder(spark, "observations"))
    replay(job, split_by_group(read_table(spark, data_dir, "raw_yields"), FILE_KEY))
    return job.observations.read()


def history_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 yield history from a stream of duplicate, revised and late-arriving observations.

    Returns one row per version. Versions are ordered by file modification time, so a late-arriving file can split a
    stored version, and the result is independent of batching and restarts.
    """
    job = HistoryMaintenance(spark, scratch_folder(spark, "history"))
    replay(
        job,
        split_by_arrival(
            read_table(spark, data_dir, "yield_observations"), "ingested_at"
        ),
    )
    return job.history.versions.read().select(*VERSION_COLUMNS, "source_file")


def resume_blocked_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block a curve's loads after an invalid load, and publish them once the invalid file is corrected.

    Returns one row per load. A load with an unparseable date or maturity publishes nothing, and is corrected by a
    newer valid file with the same name. A valid load is 'COMPLETED' on arrival, 'RESUMED' later, or still 'BLOCKED'.
    """
    job = LoadGate(spark, scratch_folder(spark, "load-gate"))
    replay(
        job,
        split_by_arrival(
            read_table(spark, data_dir, "yield_observations"), "ingested_at"
        ),
    )
    return job.outcomes().select(*FILE_LOAD, "state", "published_at", "published_rows")


def stream_curve_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily recession indicators, recomputing earlier dates when they are revised.

    Returns one row per curve and date, as stored after the last batch.
    """
    job = CurveMetrics(spark, scratch_folder(spark, "curve-metrics"))
    replay(
        job,
        split_by_arrival(
            read_table(spark, data_dir, "yield_observations"), "ingested_at"
        ),
    )
    return job.metrics.read().drop("deliveries")


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a newer file revises a loaded yield by five basis points or more.

    Returns one row per alert. Files that are not newer than the one in state are ignored, so late-arriving data never
    triggers an alert.
    """
    job = RevisionAlerts(spark, scratch_folder(spark, "revision-alerts"))
    replay(
        job,
        split_by_arrival(
            read_table(spark, data_dir, "yield_observations"), "ingested_at"
        ),
    )
    return job.alerts.read()


def stream_rule_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations over sliding 24-hour windows, deduplicating replayed files.

    Returns one row per curve and window of file modification time. Windows slide every six hours and are still
    updated by late-arriving rows.
    """
    job = WindowedRuleCounts(spark, scratch_folder(spark, "rule-windows"))
    replay(
        job,
        split_by_arrival(
            read_table(spark, data_dir, "yield_observations"), "ingested_at"
        ),
    )
    return job.windows()


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live status table with each curve's latest update and last successful completion.

    Returns one row per curve. Updates are ordered by event time, so a late event never overwrites a newer one.
    """
    job = RunMonitor(spark, scratch_folder(spark, "run-monitor"))
    replay(job, split_by_arrival(read_table(spark, data_dir, "run_events"), "event_id"))
    return job.board.read().select(
        "curve_id",
        "update_id",
        "state",
        "flagged_records",
        "status",
        "last_completed_at",
    )


def stream_delivery_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feeds with no deliveries for more than three days, and report when they resume.

    Returns one row per delivery gap. Empty payloads and error pages do not count as deliveries.
    """
    job = DeliveryGapDetector(spark, scratch_folder(spark, "delivery-silences"))
    replay(
        job, split_by_arrival(read_table(spark, data_dir, "feed_files"), "arrived_at")
    )
    return job.silences()
