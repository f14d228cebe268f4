"""Unpivot wide raw rows into typed observations, one per date and maturity, and apply validation rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from curveledger.domain import (
    CURVE_DATE_KEY,
    FILE_KEY,
    OBSERVATION_RULES,
    OBSERVATION_KEY,
)
from curveledger.functions.csv_text import is_non_blank, parse_date, parse_number
from curveledger.functions.headers import format_maturity_label, get_maturity_columns
from curveledger.functions.sql_text import literal
from curveledger.functions.yields import is_yield_in_range
from curveledger.operators import expectations
from curveledger.operators.expectations import Rule
from curveledger.operators.joins import salted_join
from curveledger.session import materialize

LINEAGE_COLUMNS = ["source_file", "file_modified_at", "ingested_at"]
FILE_VALIDATION_SCHEMA = (
    f"curve_id bigint, source_file string, {expectations.RULE_SUMMARY_SCHEMA}"
)


def has_maturities(raw: DataFrame) -> bool:
    """Return whether the raw table has any maturity columns."""
    return bool(get_maturity_columns(raw.columns))


def with_curve_date(raw: DataFrame) -> DataFrame:
    """Add ``curve_date`` parsed from ``date_text``, or null if parsing fails."""
    return raw.withColumn("curve_date", parse_date(col("date_text")))


def to_observations(raw: DataFrame) -> DataFrame:
    """Return one typed row per non-blank maturity cell.

    Unparseable dates and numbers become null and are handled by downstream validation.
    """
    if not has_maturities(raw):
        raise ValueError(f"The raw table has no maturity columns, only {raw.columns}.")
    # Catalyst inlines projections into filters. The explode is an optimizer barrier, so each cell is parsed only once.
    yield_pct = explode(array(parse_number(col("cell")))).alias("yield_pct")
    non_blank_cells = _unpivot_maturity_cells(with_curve_date(raw)).filter(
        is_non_blank(col("cell"))
    )
    return non_blank_cells.select(
        *OBSERVATION_KEY, "maturity_label", yield_pct, *LINEAGE_COLUMNS
    )


def _unpivot_maturity_cells(df: DataFrame) -> DataFrame:
    months_by_column = get_maturity_columns(df.columns)
    id_columns = [*CURVE_DATE_KEY, *LINEAGE_COLUMNS]

    # Constant lookup arrays cost two array reads per cell and avoid parsing the column name each time.
    months_sql = ", ".join(
        f"double('{value!r}')" for value in months_by_column.values()
    )
    labels_sql = ", ".join(
        literal(format_maturity_label(value)) for value in months_by_column.values()
    )
    cells = df.selectExpr(
        *id_columns,
        f"posexplode(array({', '.join(months_by_column)})::array<string>) AS (index, cell)",
    )
    return cells.selectExpr(
        *id_columns,
        "cell",
        f"array({months_sql})[index]::double AS maturity_months",
        f"array({labels_sql})[index]::string AS maturity_label",
    )


def valid_observations(observations: DataFrame) -> DataFrame:
    """Filter to observations with a date, a maturity and an in-range yield."""
    return expectations.filter_accepted(observations, OBSERVATION_RULES)


def file_verdicts(
    observations: DataFrame, rules: Sequence[Rule] = OBSERVATION_RULES
) -> DataFrame:
    """Summarize validation results per file. A file with any ``fatal_rows`` fails validation."""
    return expectations.summarize_rules(observations, rules, FILE_KEY)


def file_count_columns() -> list[Column]:
    """Return expressions for the failed file, published row and dropped record counts of a ``file_verdicts`` row."""
    return [
        expr("IF(fatal_rows > 0, 1, 0) AS failed_files"),
        expr("IF(fatal_rows > 0, 0, accepted_rows) AS long_rows"),
        expr("IF(fatal_rows > 0, 0, input_rows - accepted_rows) AS dropped_records"),
    ]


def filter_publishable(
    observations: DataFrame,
    file_results: DataFrame,
    rules: Sequence[Rule] = OBSERVATION_RULES,
) -> DataFrame:
    """Return valid observations, excluding those from files that failed validation."""
    # Materialize for accurate size statistics. Spark estimates a filtered table at its full size, so it would
    # otherwise shuffle every observation even when few files failed.
    failed_files = materialize(
        file_results.filter("fatal_rows > 0").select(*FILE_KEY), "failed-files"
    )
    salt_columns = ["curve_date", "maturity_months", "yield_pct", "ingested_at"]
    publishable = salted_join(
        expectations.filter_accepted(observations, rules),
        failed_files,
        FILE_KEY,
        salt_columns,
        "left_anti",
    )
    return publishable.select(observations.columns)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Count null, blank, unparseable, out-of-range and valid cells per curve and ``t_`` column."""
    columns = [name for name in raw.columns if name.startswith("t_")]
    cells = raw.select(
        "curve_id",
        posexplode(array(*columns).cast("array<string>")).alias("index", "cell"),
    )
    cell, number = col("cell"), col("number")
    valid_yield = when(is_yield_in_range(number), number)
    profile = (
        cells.withColumn("number", parse_number(cell))
        .groupBy("curve_id", "index")
        .agg(
            count_if(cell.isNull()).alias("null_cells"),
            count_if(~is_non_blank(cell)).alias("blank_cells"),
            count_if(is_non_blank(cell) & number.isNull()).alias("unreadable_cells"),
            count_if(~is_yield_in_range(number)).alias("out_of_range_cells"),
            count(valid_yield).alias("valid_cells"),
            F.min(valid_yield).alias("min_yield_pct"),
            F.max(valid_yield).alias("max_yield_pct"),
        )
    )
    name = lit(columns).cast("array<string>")[col("index")]
    return profile.withColumn("index", name).withColumnRenamed("index", "column_name")
