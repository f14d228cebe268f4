"""Count rule violations per curve over sliding windows of file modification time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, timestamp_seconds
from pyspark.sql.types import StructType

from curveledger.domain import OBSERVATION_RULES
from curveledger.functions.instants import SECONDS_PER_HOUR, period_number
from curveledger.operators.expectations import passes_all_rules
from curveledger.session import cached
from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.layouts import make_daily_layout
from curveledger.sources.tables import BatchLog, PartitionedTable
from curveledger.streaming.job import StreamJob

WINDOW_HOURS = 24
SLIDE_HOURS = 6

# Maps each rule name to its violation count column.
_VIOLATION_COLUMNS = {
    "valid_curve_date": "bad_dates",
    "known_maturity": "unknown_maturities",
    "yield_in_range": "bad_yields",
}
_COUNT_COLUMNS = ["observations", *_VIOLATION_COLUMNS.values(), "bad_rows"]
_WINDOW_SCHEMA = ", ".join(
    [
        "curve_id bigint",
        "window_start timestamp",
        *[f"{name} bigint" for name in _COUNT_COLUMNS],
    ]
)


class WindowedRuleCounts(StreamJob):
    """Counts deduplicated observations in windows of file modification time, however late they arrive.

    A replayed row keeps its original ``file_modified_at``, so each batch is deduplicated against only the matching
    daily partitions of ``seen``. This requires no watermark and no global state to load for every batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = StructType.fromDDL(SCHEMAS["yield_observations"]).fields
        dedup_schema = StructType(
            [field for field in fields if field.name != "ingested_at"]
        )
        self.seen = BatchLog(
            spark,
            f"{folder}/seen",
            dedup_schema,
            make_daily_layout("file_modified_at", "file_day"),
        )
        self.counts = PartitionedTable(
            spark,
            f"{folder}/counts",
            _WINDOW_SCHEMA,
            make_daily_layout("window_start", "window_day"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.append(batch_id, self._unseen(batch))
        with cached(_count_by_window(self.seen.read([batch_id]))) as batch_counts:
            self.counts.merge(
                batch_id,
                batch_counts,
                lambda stored_df, new_df: _sum_window_counts(
                    stored_df.unionByName(new_df)
                ),
            )

    def windows(self) -> DataFrame:
        """Return the counts per curve and window, with the fraction of rows that violate any rule."""
        rate = col("bad_rows") / col("observations")
        return self.counts.read().withColumn("violation_rate", rate).drop("bad_rows")

    def compact(self) -> None:
        """Compact all ``seen`` batches by file day, so later batches list only one directory per day."""
        last_batch_id = max([self.seen.superseded_through(), *self.seen.batches()])
        self.seen.supersede(last_batch_id, self.seen.read())

    def _unseen(self, batch: DataFrame) -> DataFrame:
        columns = self.seen.schema.names
        seen_df = self.seen.read(partitions=self.seen.layout.touched_by(batch))
        combined_df = batch.select(*columns, lit(True).alias("unseen")).union(
            seen_df.withColumn("unseen", lit(False))
        )
        return (
            combined_df.groupBy(*columns)
            .agg(bool_and("unseen").alias("unseen"))
            .filter("unseen")
            .drop("unseen")
        )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("curve_id", "window_start").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _count_by_window(observations: DataFrame) -> DataFrame:
    """Pre-aggregate by slide interval, then expand only those counts into the overlapping windows."""
    slide_seconds = SLIDE_HOURS * SECONDS_PER_HOUR
    slide_start = timestamp_seconds(
        period_number("file_modified_at", slide_seconds) * slide_seconds
    )
    slide_counts = observations.groupBy("curve_id", slide_start.alias("slide")).agg(
        count("*").alias("observations"),
        *[
            count_if(~rule.holds()).alias(_VIOLATION_COLUMNS[rule.name])
            for rule in OBSERVATION_RULES
        ],
        count_if(~passes_all_rules(OBSERVATION_RULES)).alias("bad_rows"),
    )
    window = F.window("slide", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    return _sum_window_counts(slide_counts.withColumn("window_start", window.start))
