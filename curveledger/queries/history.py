"""Queries that maintain, audit and publish the version history."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.domain import OBSERVATION_KEY
from curveledger.jobs import publish
from curveledger.jobs import history as jobs
from curveledger.plans import history as plans
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_table

VERSION_COLUMNS = [*OBSERVATION_KEY, "start_at", "end_at", "yield_pct"]


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the current values table.

    Returns one row per open version. Duplicates are preserved so that the health check can detect them.
    """
    return publish.publish_current(
        read_table(spark, data_dir, "yield_history"), scratch_folder(spark, "current")
    )


def rebuild_history_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full history from the raw audit trail.

    Returns one row per version. Use this after a logic change: the raw table is not modified, and the history and
    current values are overwritten.
    """
    history = jobs.rebuild_from_raw(
        read_table(spark, data_dir, "raw_yields"), scratch_folder(spark, "rebuild")
    )
    return history.select(*VERSION_COLUMNS, "source_file")


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new observations into a copy of the stored history.

    Returns one row per version in the merged copy. Keys with no valid incoming observation are left unchanged.
    """
    target = jobs.get_history_table(spark, scratch_folder(spark, "merge"))
    target.overwrite(read_table(spark, data_dir, "yield_history"))
    jobs.merge_observations(
        target,
        read_table(spark, data_dir, "yield_observations"),
        merge_id="all-deliveries",
    )
    return target.read().select(*VERSION_COLUMNS)


def current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new observations into a copy of the current values. Late-arriving files never overwrite newer values.

    Returns one row per key, with its old and new yield and whether it was inserted, updated or unchanged.
    """
    target = jobs.get_confirmed_table(spark, scratch_folder(spark, "upsert"))
    target.overwrite(
        plans.confirmed_values(read_table(spark, data_dir, "yield_history"))
    )
    return jobs.upsert_observations(
        target,
        read_table(spark, data_dir, "yield_observations"),
        upsert_id="all-deliveries",
    )


def clustered_history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the history for reads by date and maturity, and return reconciliation totals.

    Returns one row per month and maturity, computed from the written table to expose missing or duplicated rows.
    """
    history = read_table(spark, data_dir, "yield_history")
    return publish.compute_reconciliation_totals(
        publish.cluster_history(history, scratch_folder(spark, "clustered")).read()
    )


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored history for overlaps, gaps and other defects.

    Returns one row per key and defect type. Any defect can make a point-in-time read return zero or multiple yields.
    """
    return plans.find_history_defects(read_table(spark, data_dir, "yield_history"))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a corrupted history so that its versions are contiguous.

    Returns one row per version. Stored end timestamps may be wrong, so they are recomputed from the start timestamps.
    """
    target = jobs.get_history_table(spark, scratch_folder(spark, "repair"))
    jobs.repair(read_table(spark, data_dir, "yield_history"), target)
    return target.read().select(*VERSION_COLUMNS)
