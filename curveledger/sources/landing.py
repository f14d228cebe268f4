"""Landing zone with one file per run and year, at ``curve_<curve_id>/run_<run_id>/yields_<year>.csv``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    when,
)

from curveledger.functions.csv_text import is_feed_payload
from curveledger.session import materialize
from curveledger.sources import folders, text_files

_LANDING_PATH_PATTERN = r"\Acurve_(-?\d+)/run_[^/]+/[^/]+\z"


def landing_path() -> Column:
    """Build the path of a fetched file, relative to the landing directory."""
    return format_string(
        "curve_%s/run_%s/yields_%s.csv", "curve_id", "run_id", "file_year"
    )


def landing_run_id() -> Column:
    """Extract the run ID from ``source_file``, or return null if the path has no valid run ID."""
    return regexp_extract("source_file", r"/run_(-?\d+)/", 1).try_cast("bigint")


@dataclass(frozen=True)
class LandingZone:
    """Reads and writes files in a landing directory. File revisions are ordered by modification time."""

    spark: SparkSession
    folder: str

    def write(self, feed_files: DataFrame) -> DataFrame:
        """Write valid payloads unchanged and return every row with ``bytes_written`` (null for invalid payloads).

        Landing paths must be unique. If the file system cannot set modification times, they are stored in a table.
        """
        valid_payload = when(is_feed_payload(col("payload")), col("payload"))
        files_df = feed_files.withColumns(
            {"source_file": landing_path(), "payload": valid_payload}
        )
        written_df = text_files.write_files(
            files_df, self.folder, "source_file", "payload", "file_modified_at"
        )
        results_df = materialize(written_df, "landing-receipts")
        if not text_files.can_set_file_times(self.spark, self.folder):
            mtimes_df = results_df.filter("bytes_written IS NOT NULL").select(
                "source_file", "file_modified_at"
            )
            mtimes_df.write.parquet(self._file_times, mode="append")
        return results_df

    def read(self) -> DataFrame:
        """Read all landed files, including their ``payload``."""
        return self.fetch(self.listing())

    def fetch(self, files_df: DataFrame) -> DataFrame:
        """Add each file's contents as ``payload`` to rows returned by ``listing``."""
        return text_files.with_payloads(files_df, self.folder, "source_file")

    def listing(self, curves_df: DataFrame | None = None) -> DataFrame:
        """List each file's ``curve_id``, ``source_file`` and ``file_modified_at``, optionally filtered by curve."""
        subdirs_df = (
            None
            if curves_df is None
            else curves_df.select(concat(lit("curve_"), "curve_id")).distinct()
        )
        files_df = text_files.list_csv_files(
            self.spark, self.folder, subdirs_df
        ).withColumnRenamed("path", "source_file")
        curve_id = (
            regexp_extract("source_file", _LANDING_PATH_PATTERN, 1)
            .try_cast("bigint")
            .alias("curve_id")
        )
        valid_df = files_df.select(curve_id, "*").filter("curve_id IS NOT NULL")
        if not folders.exists(self.spark, self._file_times):
            return valid_df
        mtimes_df = self.spark.read.parquet(self._file_times)
        latest_mtimes_df = mtimes_df.groupBy("source_file").agg(
            F.max("file_modified_at").alias("recorded_at")
        )
        joined_df = valid_df.join(latest_mtimes_df, "source_file", "left")
        return joined_df.withColumn(
            "file_modified_at", coalesce("recorded_at", "file_modified_at")
        ).select(valid_df.columns)

    @property
    def _file_times(self) -> str:
        return f"{self.folder}/file_times"
