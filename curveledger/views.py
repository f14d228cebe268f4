"""Expose the data layers to Spark SQL: computed layers as temporary views, stored layers as external tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from curveledger.functions.sql_text import identifier, literal
from curveledger.plans.current import current_rows
from curveledger.plans.metrics import curve_metrics
from curveledger.plans.observations import (
    file_verdicts,
    filter_publishable,
    to_observations,
)
from curveledger.sources import folders
from curveledger.sources.raw_table import RawTable
from curveledger.sources.tables import BatchLog, PartitionedTable


def register_views(raw: DataFrame, history: DataFrame) -> None:
    """Register ``raw``, ``history`` and the layers derived from them as temporary views."""
    observations = to_observations(raw)
    layers = {
        "raw_rows": raw,
        "long_rows": observations,
        "valid_rows": filter_publishable(observations, file_verdicts(observations)),
        "history": history,
        "current_values": current_rows(history),
        "daily_metrics": curve_metrics(current_rows(history)),
    }
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def register_tables(
    spark: SparkSession,
    namespace: str,
    location: str,
    tables: Mapping[str, PartitionedTable | BatchLog | RawTable],
) -> None:
    """Register external tables with their current schemas in ``namespace``, creating it at ``location`` if needed."""
    location_sql = literal(folders.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(namespace)} LOCATION {location_sql}"
    )
    for name, table in tables.items():
        full_name = f"{identifier(namespace)}.{identifier(name)}"
        # Dropping an external table removes only its metadata. Dropping a managed table would also delete its data.
        if (
            spark.catalog.tableExists(full_name)
            and spark.catalog.getTable(full_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{full_name} is taken by a table that the catalog manages."
            )
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        folders.create(spark, table.path)
        path = folders.qualify_path(spark, table.path)
        spark.catalog.createTable(
            full_name, path, "parquet", table.read().schema, recursiveFileLookup="true"
        )
