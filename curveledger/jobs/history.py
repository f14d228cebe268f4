"""Batch maintenance of history tables: rebuild, merge, upsert and repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from curveledger.domain import CURVE_DATE_KEY, OBSERVATION_KEY
from curveledger.jobs.publish import publish_current
from curveledger.operators.expectations import Action, Rule, enforce_rules
from curveledger.operators.skew import HotKeys
from curveledger.plans import history as plans
from curveledger.plans.deliveries import latest_deliveries
from curveledger.plans.observations import (
    file_verdicts,
    filter_publishable,
    to_observations,
    valid_observations,
    with_curve_date,
)
from curveledger.session import materialize
from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.layouts import CurveBuckets
from curveledger.sources.tables import PartitionedTable, overwrite_table

_CONFIRMED_SCHEMA = "curve_id bigint, curve_date date, maturity_months double, yield_pct double, confirmed_at timestamp"
_ONE_OPEN_VERSION_RULE = Rule("one_open_version", "open_versions = 1", Action.FAIL)


def get_history_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the version history table in ``folder``."""
    layout = CurveBuckets.of(spark, folder).by_date_and_maturity
    return PartitionedTable(
        spark, f"{folder}/history", SCHEMAS["yield_history"], layout
    )


def get_confirmed_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table in ``folder`` with one yield per key and the timestamp of the file that last confirmed it."""
    return PartitionedTable(
        spark,
        f"{folder}/confirmed",
        _CONFIRMED_SCHEMA,
        CurveBuckets.of(spark, folder).by_date_and_maturity,
    )


def rebuild_from_raw(raw_df: DataFrame, folder: str) -> DataFrame:
    """Rebuild ``history`` and ``current`` from the full raw table, e.g. after a logic change.

    ``file_verdicts`` records failed files and dropped cell counts. Use this for a standalone history table, and
    ``Ledger.rebuild`` for a full deployment.
    """
    observations = to_observations(raw_df)
    file_results = overwrite_table(
        file_verdicts(observations), f"{folder}/file_verdicts"
    )
    history = get_history_table(raw_df.sparkSession, folder)
    # A hot observation key implies a hot curve date, so skew can be detected without unpivoting the raw rows.
    versions = plans.build_yield_versions(
        filter_publishable(observations, file_results),
        HotKeys.find(CURVE_DATE_KEY, with_curve_date(raw_df)),
    )
    history.overwrite(versions.select(*plans.HISTORY_COLUMNS))
    publish_current(history.read(), folder)
    return history.read()


def merge_observations(
    history: PartitionedTable, observations: DataFrame, merge_id: str
) -> None:
    """Merge valid observations into the history table, rewriting only the affected year and bucket partitions.

    Retry an interrupted merge with the same ``merge_id``.
    """
    valid_df = valid_observations(observations)
    history.merge(merge_id, valid_df, plans.merged_history)


def upsert_observations(
    target: PartitionedTable, observations: DataFrame, upsert_id: str
) -> DataFrame:
    """Upsert the latest observation per key, replacing only older records, and return the outcome for every key."""
    latest_df = latest_deliveries(observations)
    affected_partitions = target.layout.touched_by(valid_observations(observations))
    upserted_df = target.rewrite(
        upsert_id,
        affected_partitions,
        lambda existing: plans.upsert_values(existing, latest_df),
    )
    unaffected_df = target.read(
        set(target.partitions()).difference(affected_partitions)
    )
    return upserted_df.unionByName(
        plans.upsert_values(unaffected_df, latest_df.limit(0))
    )


def repair(corrupt_history: DataFrame, target: PartitionedTable) -> None:
    """Overwrite ``target`` with the repaired history after validating that each key has exactly one open version.

    ``corrupt_history`` may be read from ``target`` itself.
    """
    repaired = materialize(plans.repaired_history(corrupt_history), "repaired-history")
    open_versions = count_if(col("end_at").isNull()).alias("open_versions")
    enforce_rules(
        repaired.groupBy(*OBSERVATION_KEY).agg(open_versions), [_ONE_OPEN_VERSION_RULE]
    )
    target.overwrite(repaired)
