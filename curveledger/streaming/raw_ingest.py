"""Ingest files from the landing zone into the raw table."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.domain import FILE_KEY
from curveledger.session import cached
from curveledger.sources import folders
from curveledger.sources.landing import LandingZone
from curveledger.sources.raw_table import RawTable
from curveledger.sources.tables import empty
from curveledger.streaming.job import StreamJob

# Limits the work repeated when a batch is retried. Remaining files go into later batches.
FILES_PER_BATCH = 200_000

_MANIFEST_SCHEMA = (
    "curve_id bigint, source_file string, file_modified_at timestamp, loaded_by bigint"
)


class RawIngest(StreamJob):
    """Loads each file in the landing zone exactly once into the append-only ``raw`` table.

    Executors list the directory, and new files are appended to the ``manifest``. The stream reads the manifest,
    so landing paths stay on the executors and are never written to the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_folder: str):
        super().__init__(spark, folder)
        self.landing = LandingZone(spark, landing_folder)
        self.raw = RawTable(spark, f"{folder}/raw")
        self._manifest = f"{folder}/manifest"

    def manifest(self) -> DataFrame:
        """Return all files registered for ingestion, with the associated run, if any, in ``loaded_by``."""
        if not folders.exists(self.spark, self._manifest):
            return empty(self.spark, _MANIFEST_SCHEMA)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest)

    def new_files(self, curves: DataFrame | None = None) -> DataFrame:
        """Return the landed files that are not yet in the manifest, optionally limited to ``curves``."""
        return self.landing.listing(curves).join(self.manifest(), FILE_KEY, "left_anti")

    def load_new_files(
        self, files_per_batch: int = FILES_PER_BATCH, files: DataFrame | None = None
    ) -> None:
        """Load all ``new_files``, or the subset in ``files``, plus any backlog from a previous attempt, then stop."""
        files = self.new_files() if files is None else files
        with cached(
            empty(self.spark, _MANIFEST_SCHEMA).unionByName(
                files, allowMissingColumns=True
            )
        ) as entries:
            if num_batches := -(-entries.count() // files_per_batch):
                writer = entries.repartition(num_batches).write.option(
                    "maxRecordsPerFile", files_per_batch
                )
                writer.parquet(self._manifest, mode="append")
        if folders.exists(self.spark, self._manifest):
            reader = self.spark.readStream.schema(_MANIFEST_SCHEMA).option(
                "maxFilesPerTrigger", 1
            )
            self.catch_up(reader.parquet(self._manifest))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.landing.fetch(batch.drop("loaded_by"))) as files:
            raw_batch_id = self.raw.append(batch_id, files)
        # Each micro-batch reads one manifest file, so the file count identifies the last batch.
        if batch_id + 1 >= len(self.manifest().inputFiles()):
            self.absorb(raw_batch_id)

    def absorb(self, raw_batch_id: int) -> None:
        """Hook for downstream processing after the last raw batch is written. No-op by default."""
