"""Ingest task: write fetched payloads to the landing folder."""

import warnings
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when, year

from curveledger.functions.csv_text import is_feed_payload
from curveledger.functions.instants import utc_date
from curveledger.operators.timeline import before
from curveledger.session import materialize
from curveledger.sources.landing import LandingZone


class IngestResult(NamedTuple):
    """Ingest results, with one row per job run, written file and superseded payload, respectively."""

    runs: DataFrame
    files: DataFrame
    superseded: DataFrame


def _flag_superseded(fetches: DataFrame, *key_columns: str) -> DataFrame:
    """Flag every row except the latest fetch for each key as ``superseded``."""
    fetch_order = struct("file_modified_at", "file_id")
    latest = fetches.groupBy(*key_columns).agg(F.max(fetch_order).alias("last"))
    return (
        fetches.join(latest, list(key_columns))
        .withColumn("superseded", fetch_order != col("last"))
        .drop("last")
    )


def _validate_and_drop_payloads(feed_files: DataFrame) -> DataFrame:
    """Replace ``payload`` with an ``is_valid`` flag to avoid shuffling payload text during file selection."""
    flagged = feed_files.withColumn("is_valid", is_feed_payload(col("payload")))
    return materialize(flagged.drop("payload"), "fetches")


def find_superseded_payloads(feed_files: DataFrame) -> DataFrame:
    """Return metadata for valid payloads superseded by a later fetch with the same landing path."""
    valid = _validate_and_drop_payloads(feed_files).filter("is_valid")
    return materialize(
        _flag_superseded(valid, "curve_id", "run_id", "file_year").filter("superseded"),
        "superseded",
    )


def get_latest_valid_payloads(feed_files: DataFrame) -> DataFrame:
    """Return the latest valid payload per landing path. Warn with the number of superseded payloads, if any."""
    valid = feed_files.filter(is_feed_payload(col("payload")))
    superseded = find_superseded_payloads(feed_files)
    if not (count := superseded.count()):
        return valid
    warnings.warn(
        f"{count} payload(s) are not landed, because a later fetch has the same path.",
        stacklevel=2,
    )
    return valid.join(superseded, "file_id", "left_anti")


def ingest(
    job_runs: DataFrame, feed_files: DataFrame, landing_folder: str
) -> IngestResult:
    """Write each run's payloads to the landing folder, from ``start_year`` through the year of ``started_at``.

    A run stops at its first 'missing' or 'invalid' year and keeps the earlier years, so an error page never reaches
    the raw table. Payloads for the same year are deduplicated to the latest fetch. Runs are independent of each
    other, and the operation is idempotent.
    """
    last_year = year(utc_date("started_at"))
    runs = job_runs.select(
        "run_id",
        "curve_id",
        coalesce("start_year", last_year).alias("first_year"),
        last_year.alias("last_year"),
    )
    fetches = _validate_and_drop_payloads(feed_files).join(
        runs.drop("curve_id"), "run_id"
    )
    requested = _flag_superseded(
        fetches.filter("file_year BETWEEN first_year AND last_year"),
        "run_id",
        "file_year",
    )

    # Process a year only if all earlier years in the run are present and valid.
    year_window = Window.partitionBy("run_id").orderBy("file_year")
    eligible = (
        requested.filter("NOT superseded")
        .withColumn("valid_before", count_if("is_valid").over(before(year_window)))
        .filter("first_year + valid_before = file_year")
    )
    payloads = feed_files.join(
        materialize(eligible.select("file_id"), "reached-files"), "file_id", "left_semi"
    )
    results = LandingZone(job_runs.sparkSession, landing_folder).write(payloads)
    superseded = requested.filter("superseded").select("run_id", "file_year", "file_id")
    return IngestResult(
        _summarize_ingest_runs(runs, results),
        results.filter("bytes_written IS NOT NULL"),
        superseded,
    )


def _summarize_ingest_runs(runs: DataFrame, write_results: DataFrame) -> DataFrame:
    totals = write_results.groupBy("run_id").agg(
        F.count("*").alias("years_reached"),
        F.count("bytes_written").alias("files_written"),
        F.sum("bytes_written").alias("bytes_written"),
    )
    next_year = col("first_year") + col("files_written")
    is_incomplete = next_year <= col("last_year")
    failure_reason = when(
        col("years_reached") > col("files_written"), "invalid"
    ).otherwise("missing")
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, ["years_reached", "files_written", "bytes_written"])
        .select(
            "run_id",
            "curve_id",
            "files_written",
            "bytes_written",
            when(is_incomplete, failure_reason).otherwise("complete").alias("outcome"),
            when(is_incomplete, next_year).cast("int").alias("failed_year"),
        )
    )
