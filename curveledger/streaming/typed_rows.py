"""Parse new raw rows into typed observations."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.plans.observations import (
    FILE_VALIDATION_SCHEMA,
    file_verdicts,
    filter_publishable,
    to_observations,
)
from curveledger.session import cached
from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.tables import BatchLog
from curveledger.streaming.job import StreamJob


class RawToObservations(StreamJob):
    """Publishes valid ``observations`` from a stream of raw rows. Each file must arrive within a single batch.

    Files are validated before any of their rows are published. ``verdicts`` stores each file's per-rule counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.verdicts = BatchLog(
            spark, f"{folder}/file_verdicts", FILE_VALIDATION_SCHEMA
        )
        self.observations = BatchLog(
            spark, f"{folder}/observations", SCHEMAS["yield_observations"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_observations(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.verdicts.append(batch_id, file_verdicts(batch))
            self.observations.append(
                batch_id, filter_publishable(batch, self.verdicts.read([batch_id]))
            )

    def failed_files(self) -> DataFrame:
        """Return the rejected files with their rule violations."""
        return self.verdicts.read().filter("fatal_rows > 0")
