"""Audits of the fetched CSV payloads and the raw table, and exports in the feed's layout."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.jobs import export, gates
from curveledger.plans import feeds, observations
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_table


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error pages and empty responses before they reach the raw table.

    Returns one row per payload, with its verdict, the start of its first line, its size and its data line count.
    """
    return feeds.payload_audit(read_table(spark, data_dir, "feed_files"))


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw header to its column name, maturity and label.

    Returns one row per raw header. A null maturity marks a column that is skipped during loading, such as one with an
    unknown unit.
    """
    return feeds.header_catalog(read_table(spark, data_dir, "feed_files"))


def header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in which several columns map to the same maturity.

    Returns one row per file and maturity, with the number of lines on which the columns have conflicting values.
    """
    return feeds.header_collisions(read_table(spark, data_dir, "feed_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with added, removed or reordered columns.

    Returns one row per file that differs from the previous file for the same curve and year. Headers that normalise to
    the same column name do not count as drift.
    """
    return feeds.schema_drift(read_table(spark, data_dir, "feed_files"))


def truncated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that are missing dates present in the previous delivery.

    Returns one row per affected file. An interrupted download still has a valid header, so it passes validation.
    """
    return feeds.truncated_deliveries(read_table(spark, data_dir, "feed_files"))


def rescued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed CSV lines of all files, with their positions.

    Returns one row per line whose field count differs from its header's. Lines are kept verbatim so that they can be
    fixed at the source.
    """
    return gates.quarantine_malformed_lines(
        read_table(spark, data_dir, "feed_files"),
        scratch_folder(spark, "rescued-lines"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the blank and unparseable cells dropped during loading, per curve and raw column.

    Blank cells are dropped before any data quality rule counts them, so they are only reported here.
    """
    return observations.raw_column_profile(read_table(spark, data_dir, "raw_yields"))


def landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current yields as yearly CSV files, and read every cell back.

    Returns one row per non-empty cell, with its line and column. The round trip returns every current yield exactly
    once and unchanged.
    """
    run_folder = scratch_folder(spark, "export")
    export.export_yearly_csv(read_table(spark, data_dir, "yield_history"), run_folder)
    return export.read_export(spark, run_folder)
