"""Individual pipeline steps from landing files to the version history, for debugging a load."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.domain import FILE_KEY
from curveledger.jobs.ingest import get_latest_valid_payloads
from curveledger.plans import deliveries, feeds, history, observations
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_table
from curveledger.sources.landing import LandingZone
from curveledger.views import register_views


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid payloads to the landing zone and read each cell back as a string, using its own file's header.

    Returns one row per field of each data line. Nothing is cast, trimmed or dropped, which makes this useful for
    debugging suspect values.
    """
    landing = LandingZone(spark, scratch_folder(spark, "landing"))
    landing.write(get_latest_valid_payloads(read_table(spark, data_dir, "feed_files")))
    return feeds.cells(landing.read()).select(
        *FILE_KEY, "line_number", "column_number", "header", "cell"
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw rows by source file: load count, ingestion delay and rescued lines.

    Returns one row per curve, file and file modification time.
    """
    return deliveries.file_lineage(read_table(spark, data_dir, "raw_yields"))


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide raw rows into one typed row per non-blank maturity cell, before validation.

    Blank cells and non-maturity columns are skipped. Unparseable dates and numbers become null and are left for the
    quality rules to handle.
    """
    return observations.to_observations(read_table(spark, data_dir, "raw_yields"))


def long_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in the raw table that are missing from the current values, using SQL over the layer views.

    Returns one row per curve and maturity with pending dates. Cells that fail validation can never become current,
    so they are excluded.
    """
    register_views(
        read_table(spark, data_dir, "raw_yields"),
        read_table(spark, data_dir, "yield_history"),
    )
    return spark.sql("""
        SELECT curve_id, maturity_months, count(*) AS pending_dates, max(curve_date) AS latest_pending_date
        FROM (SELECT DISTINCT curve_id, curve_date, maturity_months FROM valid_rows)
        ANTI JOIN (SELECT DISTINCT curve_id, curve_date, maturity_months FROM current_values)
            USING (curve_id, curve_date, maturity_months)
        GROUP BY ALL
        """)


def revision_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each key's deliveries by file modification time and add the previous yield.

    Returns one row per key and file modification time. Ties are broken by file name, then by yield.
    """
    return deliveries.delivery_sequence(
        read_table(spark, data_dir, "yield_observations")
    )


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of all valid observations in a single batch.

    Returns one row per version. A new version starts only when the yield changes, and ``confirmed_at`` is the
    modification time of the latest file that reported the same yield.
    """
    return history.build_yield_versions(
        observations.valid_observations(
            read_table(spark, data_dir, "yield_observations")
        )
    )
