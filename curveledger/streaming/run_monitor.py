"""Maintain a live status table for all curves from the event log."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.plans.runs import (
    merge_update_totals,
    latest_update_per_curve,
    update_totals,
)
from curveledger.session import cached
from curveledger.sources.layouts import CurveBuckets
from curveledger.sources.tables import BatchLog, PartitionedTable
from curveledger.streaming.job import StreamJob

# Compact the totals log to one row per update after this many batches.
COMPACT_AFTER_BATCHES = 16

_PROGRESS_FIELD = (
    "progress struct<event_ts: timestamp, event_id: bigint, state: string>"
)
_TOTALS_SCHEMA = (
    f"curve_id bigint, update_id string, started_at timestamp, last_event_at timestamp, {_PROGRESS_FIELD}, "
    "last_completed_at timestamp, rows_written bigint, flagged_records bigint"
)
_STATUS_SCHEMA = (
    f"curve_id bigint, update_id string, {_PROGRESS_FIELD}, "
    "state string, rows_written bigint, flagged_records bigint, status string, last_completed_at timestamp"
)


class RunMonitor(StreamJob):
    """Tracks each curve's latest update and last success in the ``board`` table.

    An update's counts may arrive at any time before or after its state, so streaming state could never be evicted.
    Instead, each batch appends per-update sums to ``totals`` and recomputes its curves' status from their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold_after_batches: int = COMPACT_AFTER_BATCHES,
    ):
        super().__init__(spark, folder)
        self.fold_after_batches = fold_after_batches
        layout = CurveBuckets.of(spark, folder).by_curve
        self.totals = BatchLog(spark, f"{folder}/totals", _TOTALS_SCHEMA, layout)
        self.board = PartitionedTable(spark, f"{folder}/board", _STATUS_SCHEMA, layout)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.append(batch_id, update_totals(batch))
        affected_curves = self.totals.read([batch_id]).select("curve_id").distinct()
        latest_df = latest_update_per_curve(
            merge_update_totals(
                self.totals.read(partitions=self.totals.partitions(batch_id))
            )
        )
        with cached(
            latest_df.join(affected_curves, "curve_id", "left_semi")
        ) as changed_df:
            self.board.upsert(batch_id, changed_df, ["curve_id"])
        if batch_id - self.totals.superseded_through() >= self.fold_after_batches:
            self.totals.supersede(batch_id, merge_update_totals(self.totals.read()))
