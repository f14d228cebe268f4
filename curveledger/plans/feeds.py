"""Parse delivered CSV payloads into raw rows and audit their headers and data lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from curveledger.functions import csv_text
from curveledger.functions.headers import (
    clean_name,
    deduplicate_column_names,
    maturity_label,
    maturity_months,
)
from curveledger.operators.timeline import Timeline

DATE_COLUMN = "date"

# Maximum number of header line characters shown in the payload audit.
HEADER_PREVIEW_LENGTH = 80

_FILE_PAIR = ["file_id", "curve_id", "file_year", "previous_file_id"]


def with_headers(files: DataFrame) -> DataFrame:
    """Filter to files with a valid ``payload`` and add the original ``headers`` and their normalized ``names``."""
    payload = col("payload")
    return (
        files.filter(csv_text.is_feed_payload(payload))
        .withColumn(
            "headers", csv_text.split_fields(csv_text.extract_header_line(payload))
        )
        .withColumn("names", transform("headers", clean_name))
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Explode ``payload`` to one row per data line, replacing it with ``line_number``, ``raw_line`` and ``fields``."""
    return (
        files.select(
            "*",
            posexplode(csv_text.split_lines(col("payload"))).alias(
                "_index", "raw_line"
            ),
        )
        .filter((col("_index") > 0) & csv_text.has_content(col("raw_line")))
        .withColumns(
            {
                "line_number": col("_index") + 1,
                "fields": csv_text.split_fields(col("raw_line")),
            }
        )
        .drop("payload", "_index")
    )


def cells(files: DataFrame) -> DataFrame:
    """Return one row per data field, with a 1-based ``column_number``, ``header``, ``cell`` and ``first_cell``."""
    return (
        data_lines(with_headers(files))
        .withColumn("first_cell", col("fields")[0])
        .select("*", posexplode("fields").alias("_index", "cell"))
        .withColumns(
            {"column_number": col("_index") + 1, "header": get("headers", "_index")}
        )
        .drop("_index")
    )


def raw_rows(files: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Parse landed files into ``date_text``, the string columns in ``column_mapping``, and lineage columns.

    ``column_mapping`` maps normalized header names to output columns and is resolved once per file. A line with the
    wrong number of fields is still parsed by position and is also preserved in ``rescued_data``.
    """
    # Pass the names as a single literal to keep header text out of the SQL. Names never contain a newline.
    source_names = split(lit("\n".join([DATE_COLUMN, *column_mapping])), "\n")
    # The explode is an optimizer barrier. Without it, Catalyst would normalize the headers again for every lookup.
    normalized = with_headers(files).withColumn("names", explode(array("names")))
    indexed = normalized.withColumns(
        {
            "positions": transform(source_names, _column_index),
            "expected_fields": size("headers"),
        }
    )
    select_exprs = {"curve_id": "curve_id"}
    for index, column in enumerate(["date_text", *column_mapping.values()]):
        select_exprs[column] = f"nullif(get(fields, positions[{index}]), '')"
    select_exprs |= {
        "rescued_data": "IF(size(fields) != expected_fields, raw_line, NULL)",
        "source_file": "source_file",
        "file_modified_at": "file_modified_at",
        "ingested_at": "current_timestamp()",
    }
    # Assign output names last so that a header such as 'Fields' cannot shadow an intermediate column.
    return data_lines(indexed).selectExpr(*select_exprs.values()).toDF(*select_exprs)


def _column_index(name: Column) -> Column:
    """Return the 0-based index of a file's first column matching ``name``, or -1 if there is none."""
    return (array_position("names", name) - 1).cast("int")


def column_usage(raw_cells: DataFrame) -> DataFrame:
    """Return the populated cell count, file count and earliest file modification time for each key in ``cells``."""
    return (
        raw_cells.select(
            "source_file",
            "file_modified_at",
            explode("cells").alias("column_name", "cell"),
        )
        .groupBy("column_name")
        .agg(
            count("*").alias("filled_cells"),
            count_distinct("source_file").alias("files"),
            F.min("file_modified_at").alias("first_filled_at"),
        )
    )


def payload_audit(feed_files: DataFrame) -> DataFrame:
    """Classify each fetched payload as 'valid', 'empty' or 'bad_header' (for example, an error page)."""
    payload = col("payload")
    is_valid = csv_text.is_feed_payload(payload)
    is_empty = csv_text.is_empty_payload(payload)
    non_blank_line_count = size(
        F.filter(csv_text.split_lines(payload), csv_text.has_content)
    )
    return feed_files.select(
        "file_id",
        when(is_valid, "valid")
        .when(is_empty, "empty")
        .otherwise("bad_header")
        .alias("verdict"),
        when(
            ~is_empty,
            csv_text.extract_header_line(payload).substr(1, HEADER_PREVIEW_LENGTH),
        ).alias("header_start"),
        coalesce(octet_length(payload), lit(0)).cast("bigint").alias("payload_bytes"),
        when(is_valid, non_blank_line_count - 1).cast("bigint").alias("data_lines"),
    )


def header_catalog(feed_files: DataFrame) -> DataFrame:
    """List each distinct raw header with its normalized column name, maturity, label and usage statistics."""
    header_stats = (
        with_headers(feed_files)
        .select(
            "curve_id",
            "file_modified_at",
            explode(array_distinct("headers")).alias("header"),
        )
        .groupBy("header")
        .agg(
            count("*").alias("files"),
            count_distinct("curve_id").alias("curves"),
            F.min("file_modified_at").alias("first_seen_at"),
        )
    )
    return (
        header_stats.withColumn("column_name", clean_name(col("header")))
        .withColumn("maturity_months", maturity_months(col("column_name")))
        .withColumn("maturity_label", maturity_label(col("maturity_months")))
        .select(
            "header",
            "column_name",
            "maturity_months",
            "maturity_label",
            "files",
            "curves",
            "first_seen_at",
        )
    )


def header_collisions(feed_files: DataFrame) -> DataFrame:
    """Find maturities that appear in multiple columns of a file and count the lines with conflicting values."""

    def has_conflict(fields: Column) -> Column:
        values = transform("positions", lambda position: trim(get(fields, position)))
        return size(array_distinct(F.filter(values, lambda value: value != ""))) > 1

    duplicate_maturities = F.filter(
        "months", lambda months, index: array_position("months", months) <= index
    )
    positions = transform(
        "months", lambda months, index: when(months == col("maturity_months"), index)
    )
    body_lines = F.filter(
        csv_text.split_lines(col("payload")), lambda _, index: index > 0
    )
    return (
        with_headers(feed_files)
        .withColumn("months", transform("names", maturity_months))
        .withColumn("maturity_months", explode(array_distinct(duplicate_maturities)))
        .withColumn("positions", array_compact(positions))
        .select(
            "file_id",
            "maturity_months",
            transform("positions", lambda position: get("headers", position)).alias(
                "headers"
            ),
            size(F.filter(transform(body_lines, csv_text.split_fields), has_conflict))
            .cast("bigint")
            .alias("conflicting_lines"),
        )
    )


def _with_previous_delivery(valid_files: DataFrame, content: Column) -> DataFrame:
    """Pair each file's ``content`` with ``previous_content`` from the preceding file for the same curve and year."""
    deliveries = valid_files.select(
        "file_id", "curve_id", "file_year", "file_modified_at", content.alias("content")
    )
    return Timeline(
        ["curve_id", "file_year"], "file_modified_at", ["file_id"]
    ).look_back(
        deliveries,
        1,
        previous_file_id=lag("file_id").over,
        previous_content=lag("content").over,
    )


def schema_drift(feed_files: DataFrame) -> DataFrame:
    """Return deliveries whose columns differ from the previous delivery for the same curve and year."""
    paired = _with_previous_delivery(
        with_headers(feed_files), deduplicate_column_names(col("names"))
    )
    current = col("content")
    previous = col("previous_content")
    return paired.filter(current != previous).select(
        *_FILE_PAIR,
        sort_array(array_except(current, previous)).alias("added"),
        sort_array(array_except(previous, current)).alias("removed"),
        (
            array_intersect(current, previous) != array_intersect(previous, current)
        ).alias("reordered"),
    )


def truncated_deliveries(feed_files: DataFrame) -> DataFrame:
    """Return deliveries whose first column is missing dates from the previous delivery for the same curve and year."""
    payload = col("payload")
    first_cells = transform(
        csv_text.split_lines(payload), lambda line: csv_text.split_fields(line)[0]
    )
    dates = array_compact(transform(first_cells, csv_text.parse_date))
    return (
        _with_previous_delivery(
            feed_files.filter(csv_text.is_feed_payload(payload)), dates
        )
        .withColumn("lost", array_except("previous_content", "content"))
        .filter(size("lost") > 0)
        .select(
            *_FILE_PAIR,
            size("lost").alias("lost_dates"),
            array_min("lost").alias("first_lost_date"),
            array_max("lost").alias("last_lost_date"),
        )
    )


def malformed_lines(feed_files: DataFrame) -> DataFrame:
    """Return the raw data lines whose field count differs from the header's."""
    return (
        data_lines(
            with_headers(feed_files).withColumn("expected_fields", size("headers"))
        )
        .withColumn("found_fields", size("fields"))
        .filter("found_fields != expected_fields")
        .select("file_id", "line_number", "expected_fields", "found_fields", "raw_line")
    )
