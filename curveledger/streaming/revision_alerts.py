"""Alert on large revisions to previously loaded yields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, timestamp_micros, unix_micros

from curveledger.domain import OBSERVATION_KEY
from curveledger.functions.yields import difference
from curveledger.operators.skew import max_per_key
from curveledger.operators.timeline import Running, Timeline
from curveledger.plans.deliveries import DELIVERY_ORDER
from curveledger.plans.observations import valid_observations
from curveledger.session import cached
from curveledger.sources.layouts import CurveBuckets
from curveledger.sources.tables import BatchLog, PartitionedTable
from curveledger.streaming.job import StreamJob

# Five basis points.
ALERT_THRESHOLD_PCT = 0.05

_KEY_SCHEMA = "curve_id bigint, curve_date date, maturity_months double"
_LATEST_YIELD_SCHEMA = f"{_KEY_SCHEMA}, file_modified_at timestamp, yield_pct double"
_ALERT_SCHEMA = (
    f"{_KEY_SCHEMA}, ingested_at timestamp, source_file string, old_yield_pct double, new_yield_pct double, "
    "revision double"
)


class RevisionAlerts(StreamJob):
    """Appends to ``alerts`` when a strictly newer file changes the latest yield in ``held`` by at least the threshold.

    The latest yields never expire, so they are stored in a table and each batch reads only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_pct: float = ALERT_THRESHOLD_PCT,
    ):
        super().__init__(spark, folder)
        self.threshold_pct = threshold_pct
        self.held = PartitionedTable(
            spark,
            f"{folder}/held",
            _LATEST_YIELD_SCHEMA,
            CurveBuckets.of(spark, folder).by_date_and_maturity,
        )
        self.alerts = BatchLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_observations(stream).select(
            *OBSERVATION_KEY, *DELIVERY_ORDER, "ingested_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected_partitions = self.held.layout.touched_by(batch)
        if not affected_partitions:
            return
        with cached(
            _get_yield_transitions(self.held.read(affected_partitions), batch)
        ) as transitions:
            # Write alerts first: once the stored yields are updated, a retry cannot recompute the alerts.
            self.alerts.append(batch_id, self._alerts(transitions))
            latest_df = max_per_key(
                transitions, OBSERVATION_KEY, ["file_modified_at", "yield_pct"]
            )
            self.held.rewrite(batch_id, affected_partitions, lambda _: latest_df)

    def _alerts(self, transitions: DataFrame) -> DataFrame:
        return transitions.select(
            *OBSERVATION_KEY,
            "ingested_at",
            "source_file",
            "old_yield_pct",
            col("yield_pct").alias("new_yield_pct"),
            difference("yield_pct", "old_yield_pct").alias("revision"),
        ).filter(F.abs("revision") >= self.threshold_pct)


def _get_yield_transitions(stored_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return the stored yields and their successive updates, each with the previous value as ``old_yield_pct``."""
    baseline_df = stored_df.withColumn("ingested_at", timestamp_micros(lit(-(1 << 62))))
    # Break ties on file modification time in favor of the earliest load.
    priority = struct(
        "file_modified_at", (-unix_micros("ingested_at")).alias("loaded_early")
    )

    def find_transitions(df: DataFrame, timeline: Timeline) -> DataFrame:
        running_max_df = timeline.running(
            timeline.winners(df, DELIVERY_ORDER), best_claim=Running.max(priority)
        )
        transitions = running_max_df.filter(priority == col("best_claim")).drop(
            "best_claim"
        )
        return timeline.look_back(transitions, 1, old_yield_pct=lag("yield_pct").over)

    candidates = valid_df.unionByName(baseline_df, allowMissingColumns=True)
    return Timeline(OBSERVATION_KEY, "ingested_at").apply(candidates, find_transitions)
