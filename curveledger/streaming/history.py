"""Incrementally maintain the version history from duplicate, revised and late-arriving observations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from curveledger.domain import CURVE_DATE_KEY, OBSERVATION_RULES
from curveledger.operators.expectations import rule_counts
from curveledger.operators.skew import HotKeys
from curveledger.plans.history import (
    OBSERVATION_LOG_COLUMNS,
    compacted_log,
    diff_versions,
    build_yield_versions,
)
from curveledger.plans.observations import valid_observations
from curveledger.session import run_concurrently, materialize, use_small_tasks
from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.layouts import CurveBuckets
from curveledger.sources.tables import BatchLog, PartitionedTable
from curveledger.streaming.job import StreamJob

_OBSERVATION_LOG_SCHEMA = (
    "curve_id bigint, curve_date date, maturity_months double, yield_pct double, source_file string, "
    "file_modified_at timestamp"
)
_RULE_COUNT_SCHEMA = (
    "curve_id bigint, rule_name string, passed_records bigint, failed_records bigint"
)

# Hash (curve, year) pairs into a fixed number of keys, so the key list can be broadcast for any number of curves.
_LOTS = 2**20


class HistoryStore:
    """Stores the ``versions`` table and the observation ``log`` it is derived from.

    Late files cannot be merged from versions alone: A at t=1 and A at t=3 collapse into one version, but if B at t=2
    arrives later, the observation at t=3 is needed again. Each batch is therefore merged with the stored versions of
    its curve-years, or with their logged rows if it is late. Only the batch's year and bucket partitions are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['yield_history']}, confirmed_at timestamp"
        buckets = CurveBuckets.of(spark, folder)
        self.versions = PartitionedTable(
            spark, f"{folder}/history", schema, buckets.by_date_and_maturity
        )
        self.log = BatchLog(
            spark,
            f"{folder}/observation_log",
            _OBSERVATION_LOG_SCHEMA,
            buckets.as_loaded,
        )

    def apply(self, batch_id: int, valid_df: DataFrame) -> None:
        """Merge a batch of valid observations into the affected partitions."""
        is_retry = self.log.note(batch_id) is not None
        self.log.append(batch_id, valid_df.select(*OBSERVATION_LOG_COLUMNS))
        affected_partitions = self.log.partitions(batch_id)
        if not affected_partitions:
            return
        # A failed attempt may have partially overwritten these partitions, so a retry rebuilds them from the log alone.
        if is_retry or set(affected_partitions).isdisjoint(self.versions.partitions()):
            self.versions.replace_partitions(
                build_yield_versions(self.log.read(partitions=affected_partitions))
            )
        else:
            self._merge(self.versions.read(affected_partitions), batch_id)

    def replace(self, last_batch_id: int, valid_df: DataFrame) -> None:
        """Replace all batches through ``last_batch_id`` with ``valid_df`` and rebuild the history."""
        self.log.supersede(last_batch_id, valid_df.select(*OBSERVATION_LOG_COLUMNS))
        self.versions.overwrite(build_yield_versions(self.log.read()))

    def compact(self, horizon: datetime | None = None) -> None:
        """Compact the log into one directory, keeping the rows needed to merge files modified at or after ``horizon``.

        Without a horizon, files of any age can still be merged. The log is replaced only if the history is unchanged.
        """
        last_batch_id = max([self.log.superseded_through(), *self.log.batches()])
        log_df = self.log.read()
        with use_small_tasks(log_df.sparkSession):
            compacted_df = materialize(compacted_log(log_df, horizon), "compacted-log")
            if not diff_versions(log_df, compacted_df).isEmpty():
                raise RuntimeError("Compacting the log would change the history.")
        self.log.supersede(last_batch_id, self.versions.layout.gather(compacted_df))

    def _merge(self, stored_df: DataFrame, batch_id: int) -> None:
        new_df = self.log.read([batch_id])
        partition_col = self.log.layout.number()
        affected_keys = materialize(
            _get_affected_curve_years(stored_df, new_df, partition_col),
            "delivered-lots",
        )
        late_keys = affected_keys.filter("is_late")
        in_order_keys = affected_keys.filter("NOT is_late")
        late_partitions = (
            late_keys.select(explode("folders").alias("folder"))
            .agg(collect_set("folder"))
            .first()[0]
        )
        logged_df = _join_on_curve_year(
            self.log.read(partitions=late_partitions, without=batch_id),
            late_keys,
            "left_semi",
        )
        observations = (
            _get_boundary_observations(
                _join_on_curve_year(stored_df, in_order_keys, "left_semi")
            )
            .unionByName(new_df)
            .unionByName(logged_df)
        )
        merged_df = build_yield_versions(
            observations, HotKeys.find(CURVE_DATE_KEY, stored_df, new_df, logged_df)
        )
        self.versions.replace_partitions(
            _join_on_curve_year(stored_df, affected_keys, "left_anti").unionByName(
                merged_df
            )
        )


def _curve_year_key() -> Column:
    """Hash curve and year into a key, which may collide. A file covers one curve-year, so lateness has that grain."""
    return pmod(xxhash64("curve_id", year("curve_date")), lit(_LOTS))


def _get_affected_curve_years(
    stored_df: DataFrame, new_df: DataFrame, partition_col: Column
) -> DataFrame:
    """Return each key with new rows and its partitions. It ``is_late`` unless all new rows postdate its versions."""
    timestamps_df = stored_df.select(*CURVE_DATE_KEY, "confirmed_at").unionByName(
        new_df.select(*CURVE_DATE_KEY, "file_modified_at", lit(True).alias("is_new")),
        allowMissingColumns=True,
    )
    is_late = coalesce(F.min("file_modified_at") <= F.max("confirmed_at"), lit(False))
    return (
        timestamps_df.groupBy(
            _curve_year_key().alias("lot"), partition_col.alias("folder")
        )
        .agg(bool_or("is_new").alias("is_new"), is_late.alias("is_late"))
        .groupBy("lot")
        .agg(
            *[bool_or(name).alias(name) for name in ("is_new", "is_late")],
            collect_set("folder").alias("folders"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def _join_on_curve_year(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return df.join(
        broadcast(keys_df.select("lot")), _curve_year_key() == col("lot"), how
    )


def _get_boundary_observations(versions: DataFrame) -> DataFrame:
    """Return each version's first and last observation. The first has no stored source file; its null loses ties."""
    boundary_time = explode(array_distinct(array("start_at", "confirmed_at")))
    latest_file = when(
        col("file_modified_at") == col("confirmed_at"), col("source_file")
    )
    boundaries_df = versions.withColumn("file_modified_at", boundary_time)
    return boundaries_df.withColumn("source_file", latest_file).select(
        *OBSERVATION_LOG_COLUMNS
    )


class HistoryMaintenance(StreamJob):
    """Merges a stream of observations into ``history`` and records ``rule_counts`` for each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = HistoryStore(spark, folder)
        self.rule_counts = BatchLog(spark, f"{folder}/rule_counts", _RULE_COUNT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*OBSERVATION_LOG_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.rule_counts.append(
                batch_id, rule_counts(batch, OBSERVATION_RULES, ["curve_id"])
            ),
            lambda: self.history.apply(batch_id, valid_observations(batch)),
        )
