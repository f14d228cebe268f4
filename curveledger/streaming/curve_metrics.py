"""Streaming job that incrementally updates the daily recession indicators as deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from curveledger.domain import CURVE_DATE_KEY, KEY_YIELDS
from curveledger.operators.joins import salted_join
from curveledger.plans.current import curve_window
from curveledger.plans.metrics import (
    METRICS_SCHEMA,
    metrics_from_deliveries,
    latest_key_deliveries,
)
from curveledger.session import cached
from curveledger.sources.layouts import CurveBuckets, filter_partitions_by_bucket
from curveledger.sources.tables import PartitionedTable, overwrite_table
from curveledger.streaming.job import StreamJob

_DELIVERY_TYPE = (
    "struct<file_modified_at: timestamp, source_file: string, yield_pct: double>"
)
_DELIVERY_FIELDS = ", ".join(f"{name}: {_DELIVERY_TYPE}" for name in KEY_YIELDS)
_SCHEMA = f"{METRICS_SCHEMA}, deliveries struct<{_DELIVERY_FIELDS}>"


class CurveMetrics(StreamJob):
    """Incrementally updates the ``metrics`` table from a stream of observations.

    Each daily row records the source ``deliveries`` of its key yields. New deliveries are compared only with those,
    so no streaming state is needed. A batch upserts each date that has a newer delivery, plus the next curve date,
    whose daily change depends on it. Only the buckets containing the batch's curves are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.buckets = CurveBuckets.of(spark, folder)
        self.metrics = PartitionedTable(
            spark, f"{folder}/metrics", _SCHEMA, self.buckets.by_date
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = overwrite_table(
            latest_key_deliveries(batch_df), f"{self.folder}/latest_deliveries"
        )
        with cached(self._affected_rows(deliveries_df)) as changes_df:
            self.metrics.upsert(batch_id, changes_df, CURVE_DATE_KEY)

    def _affected_rows(self, deliveries_df: DataFrame) -> DataFrame:
        curves_df = deliveries_df.select("curve_id").distinct()
        partitions = filter_partitions_by_bucket(
            self.metrics.partitions(), self.buckets.by_curve.touched_by(deliveries_df)
        )
        existing_df = salted_join(
            self.metrics.read(partitions),
            curves_df,
            ["curve_id"],
            ["curve_date"],
            "left_semi",
        )
        existing_deliveries_df = existing_df.select(
            *CURVE_DATE_KEY, "deliveries.*", col("deliveries").alias("held")
        )
        latest_df = (
            existing_deliveries_df.unionByName(deliveries_df, allowMissingColumns=True)
            .groupBy(*CURVE_DATE_KEY)
            .agg(*[F.max(name).alias(name) for name in [*KEY_YIELDS, "held"]])
            .withColumn("deliveries", struct(*KEY_YIELDS))
        )
        has_changed = ~col("deliveries").eqNullSafe(col("held"))
        return (
            metrics_from_deliveries(latest_df)
            .withColumn("affected", has_changed | lag(has_changed).over(curve_window()))
            .filter("affected")
            .drop("held", "affected")
        )
