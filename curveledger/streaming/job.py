"""Base class for streaming jobs, each of which stores its tables and checkpoint under one directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curveledger.session import (
    SMALL_TASK_SETTINGS,
    TASK_SETTINGS,
    configured,
    get_unset_settings,
)
from curveledger.sources.folders import get_listing_settings

# Events can arrive arbitrarily late, so state is never evicted. Store it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Updates tables in micro-batches. Spark replays the last batch on restart, so processing must be idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated output rows are passed to ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream)
            .writeStream.foreachBatch(self._process_adaptively)
            .trigger(**trigger)
        )
        with configured(self.spark, self._settings()):
            return writer.start(
                outputMode="update", checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with configured(self.spark, self._settings()):
            self.start(stream, availableNow=True).awaitTermination()

    def _settings(self) -> dict[str, str]:
        defaults = {
            **TASK_SETTINGS,
            **SMALL_TASK_SETTINGS,
            **_STATE_SETTINGS,
            **get_listing_settings(self.spark),
        }
        return get_unset_settings(self.spark, defaults)

    def _process_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but batch processing needs it to split skewed partitions.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.process(batch, batch_id)
