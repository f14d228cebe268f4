"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.sources import folders, tables

SCHEMAS = {
    "job_runs": "run_id bigint, curve_id bigint, environment string, start_year int, started_at timestamp",
    "feed_files": (
        "file_id bigint, run_id bigint, curve_id bigint, file_year int, file_modified_at timestamp, "
        "arrived_at timestamp, payload string"
    ),
    "yield_observations": (
        "curve_id bigint, curve_date date, maturity_months double, maturity_label string, yield_pct double, "
        "source_file string, file_modified_at timestamp, ingested_at timestamp"
    ),
    "yield_history": (
        "curve_id bigint, curve_date date, maturity_months double, maturity_label string, yield_pct double, "
        "source_file string, start_at timestamp, end_at timestamp"
    ),
    "run_events": (
        "event_id bigint, curve_id bigint, event_type string, event_ts timestamp, "
        "origin struct<update_id: string, flow_name: string>, details string"
    ),
    "asof_requests": "request_id bigint, curve_id bigint, curve_date date, maturity_months double, known_at timestamp",
    "recession_labels": "curve_id bigint, month_start date, recession_ahead int",
    "market_holidays": "holiday_date date, holiday_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. ``raw_yields`` uses schema merging because each new header adds a column."""
    reader = (
        spark.read.schema(SCHEMAS[name])
        if name in SCHEMAS
        else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist yet."""
    if folders.exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return tables.empty(spark, SCHEMAS[name])
