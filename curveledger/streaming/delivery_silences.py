"""Streaming job that detects gaps in feed deliveries and records when deliveries resume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from curveledger.functions.csv_text import is_feed_payload
from curveledger.functions.instants import (
    SECONDS_PER_HOUR,
    hours_between,
    period_number,
)
from curveledger.operators.timeline import before, cumulative_window
from curveledger.session import cached
from curveledger.sources.layouts import CurveBuckets
from curveledger.sources.tables import PartitionedTable
from curveledger.streaming.job import StreamJob

GAP_THRESHOLD_HOURS = 72

_SESSION_SCHEMA = "curve_id bigint, active_since timestamp, silent_since timestamp, last_arrival timestamp, resumed_at timestamp"


class DeliveryGapDetector(StreamJob):
    """Detects long gaps between each curve's valid deliveries by sessionizing a stream of fetched files.

    The ``spells`` table has one row per delivery session, including the gap after it. A delivery extends a session,
    merges two or starts a new one, so arrival order does not matter. Open gaps are measured at read time against the
    latest arrival of any file, valid or not, so a batch rewrites only the buckets containing its curves.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_threshold_hours: int = GAP_THRESHOLD_HOURS,
    ):
        super().__init__(spark, folder)
        self.silent_after_hours = gap_threshold_hours
        self.spells = PartitionedTable(
            spark,
            f"{folder}/spells",
            _SESSION_SCHEMA,
            CurveBuckets.of(spark, folder).by_curve,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delivered_at = when(is_feed_payload(col("payload")), col("arrived_at"))
        return stream_df.select(
            "curve_id", "arrived_at", delivered_at.alias("delivered_at")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A period as long as the threshold cannot contain a gap, so pre-aggregate each period into a partial session.
        period = period_number(
            "arrived_at", self.silent_after_hours * SECONDS_PER_HOUR
        ).alias("period")
        partial_sessions_df = batch_df.groupBy("curve_id", period).agg(
            F.min("delivered_at").alias("active_since"),
            F.max("delivered_at").alias("silent_since"),
            F.max("arrived_at").alias("last_arrival"),
        )
        with cached(partial_sessions_df.drop("period")) as new_df:
            self.spells.merge(batch_id, new_df, self._joined)

    def silences(self) -> DataFrame:
        """Return the delivery gaps that exceed the threshold. ``resumed_at`` is null for open gaps."""
        sessions_df = self.spells.read()
        latest_arrival = timestamp_micros(
            lit(sessions_df.agg(unix_micros(F.max("last_arrival"))).first()[0]).cast(
                "bigint"
            )
        )
        gap_hours = hours_between(
            "silent_since", coalesce("resumed_at", latest_arrival)
        )
        gaps_df = sessions_df.filter(gap_hours > self.silent_after_hours)
        return gaps_df.select(
            "curve_id", "silent_since", "resumed_at", gap_hours.alias("silent_hours")
        )

    def _joined(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sessions_df = existing_df.select(new_df.columns).union(new_df)
        window_spec = Window.partitionBy("curve_id").orderBy(
            "active_since", "silent_since"
        )
        gap_hours = hours_between(
            F.max("silent_since").over(before(window_spec)), "active_since"
        )
        return (
            sessions_df.withColumn("after_silence", gap_hours > self.silent_after_hours)
            .withColumn(
                "spell", count_if("after_silence").over(cumulative_window(window_spec))
            )
            .groupBy("curve_id", "spell")
            .agg(
                F.min("active_since").alias("active_since"),
                F.max("silent_since").alias("silent_since"),
                F.max("last_arrival").alias("last_arrival"),
            )
            .withColumn("resumed_at", lead("active_since").over(window_spec))
            .drop("spell")
        )
