"""Test helpers for building small DataFrames and collecting results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curveledger.functions.headers import format_maturity_label
from curveledger.sources.inputs import SCHEMAS

DAY = date(2025, 3, 6)


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on ``DAY``."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_current_history(
    spark: SparkSession, quotes: Iterable[tuple[int, date, float, float]]
) -> DataFrame:
    """Build a history with one open version for each (curve, date, months, yield)."""
    rows = [
        (curve, day, months, format_maturity_label(months), pct, "a", at_hour(0), None)
        for curve, day, months, pct in quotes
    ]
    return make_df(spark, "yield_history", rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(collect_sorted(df.withColumn("result", function(col("given")))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recording_writes() -> Iterator[list[tuple[str, str]]]:
    """Record the path and physical plan of every Parquet write inside the context, from any thread."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        writes.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes
