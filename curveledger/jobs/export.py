"""Export current yields as yearly wide-format CSV files matching the feed's layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    current_timestamp,
    date_format,
    flatten,
    format_string,
    lit,
    map_from_entries,
    regexp_extract,
    sort_array,
    struct,
    transform,
    try_element_at,
    year,
)

from curveledger.functions.csv_text import DATE_FORMAT, DATE_HEADER, parse_number
from curveledger.functions.headers import maturity_header
from curveledger.plans import feeds
from curveledger.plans.current import current_yields
from curveledger.session import materialize, spread
from curveledger.sources.text_files import list_csv_files, with_payloads, write_files

_EXPORT_FILE_KEY = ["curve_id", "file_year"]
_FILE_PATH_PATTERN = r"\Acurve_(-?\d+)/yields_(-?\d+)\.csv\z"


def export_yearly_csv(history: DataFrame, run_folder: str) -> DataFrame:
    """Write ``curve_<id>/yields_<year>.csv`` under ``run_folder`` and return each ``path`` with its ``bytes_written``.

    Each file has one column per maturity and one row per date, newest first. A rerun replaces each file atomically.
    Files are never deleted: if a year no longer has any current yields, its file is rewritten with only a header.
    """
    existing_files = _read_exported_files(history.sparkSession, run_folder).select(
        *_EXPORT_FILE_KEY
    )
    files = (
        _build_csv_payloads(history)
        .join(existing_files, _EXPORT_FILE_KEY, "full")
        .select(
            format_string("curve_%s/yields_%s.csv", *_EXPORT_FILE_KEY).alias("path"),
            concat(coalesce("payload", lit(DATE_HEADER)), lit("\n")).alias("payload"),
            current_timestamp().alias("exported_at"),
        )
    )
    return materialize(
        write_files(files, run_folder, "path", "payload", "exported_at"),
        "export-receipts",
    )


def read_export(spark: SparkSession, run_folder: str) -> DataFrame:
    """Read all non-empty yield cells from the exported files, with their line and column numbers."""
    return (
        feeds.cells(
            with_payloads(_read_exported_files(spark, run_folder), run_folder, "path")
        )
        .filter("column_number > 1 AND cell != ''")
        .select(
            *_EXPORT_FILE_KEY,
            (col("line_number") - 1).alias("line_number"),
            (col("column_number") - 1).alias("column_number"),
            col("first_cell").alias("date_text"),
            "header",
            parse_number(col("cell")).alias("yield_pct"),
        )
    )


def _build_csv_payloads(history: DataFrame) -> DataFrame:
    """Build the CSV text for each curve and year. A file has at most 366 dates, so it fits in a single row."""
    yields = current_yields(history).withColumn("file_year", year("curve_date"))
    cell_struct = struct(
        "maturity_months", col("yield_pct").cast("string").alias("text")
    )
    day_struct = struct(
        "curve_date", date_format("curve_date", DATE_FORMAT).alias("date_text"), "cells"
    )
    yearly_df = (
        spread(yields, *_EXPORT_FILE_KEY)
        .groupBy(*_EXPORT_FILE_KEY, "curve_date")
        .agg(collect_list(cell_struct).alias("cells"))
        .groupBy(*_EXPORT_FILE_KEY)
        .agg(
            sort_array(collect_list(day_struct), asc=False).alias("days"),
            sort_array(
                array_distinct(flatten(collect_list("cells.maturity_months")))
            ).alias("maturities"),
        )
    )

    def format_line(day: Column) -> Column:
        cells = transform(
            "maturities", lambda months: try_element_at(day.cells, months)
        )
        return concat_ws(
            ",", day.date_text, array_join(cells, ",", null_replacement="")
        )

    daily_quotes = transform(
        "days", lambda day: day.withField("cells", map_from_entries(day.cells))
    )
    header = concat_ws(",", lit(DATE_HEADER), transform("maturities", maturity_header))
    return yearly_df.select(
        *_EXPORT_FILE_KEY,
        concat_ws("\n", header, transform(daily_quotes, format_line)).alias("payload"),
    )


def _read_exported_files(spark: SparkSession, run_folder: str) -> DataFrame:
    files = list_csv_files(spark, run_folder).filter(
        col("path").rlike(_FILE_PATH_PATTERN)
    )
    return files.select(
        regexp_extract("path", _FILE_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("curve_id"),
        regexp_extract("path", _FILE_PATH_PATTERN, 2)
        .try_cast("int")
        .alias("file_year"),
        "path",
    )
