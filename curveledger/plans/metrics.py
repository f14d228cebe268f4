"""Daily recession indicators: benchmark yields, 10-year spreads, curve shape and the daily 10-year yield change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from curveledger.domain import CURVE_DATE_KEY, KEY_YIELDS
from curveledger.functions.instants import instant
from curveledger.functions.yields import (
    value_at_benchmark,
    curve_shape,
    difference,
    is_benchmark,
)
from curveledger.plans.current import curve_window, benchmark_yields
from curveledger.plans.deliveries import DELIVERY_ORDER
from curveledger.plans.observations import valid_observations

METRICS_SCHEMA = (
    "curve_id bigint, curve_date date, y_3m double, y_2y double, y_10y double, y_30y double, "
    "spread_10y_2y double, spread_10y_3m double, curve_shape string, change_1d_10y double"
)


def with_curve_metrics(benchmarks: DataFrame) -> DataFrame:
    """Add metric columns to a DataFrame of benchmark yields with one row per curve and date.

    The daily change is relative to the curve's previous row, regardless of the gap between their dates.
    """
    spreads = {
        "spread_10y_2y": difference("y_10y", "y_2y"),
        "spread_10y_3m": difference("y_10y", "y_3m"),
    }
    return (
        benchmarks.withColumns(spreads)
        .withColumn("curve_shape", curve_shape(col("spread_10y_2y")))
        .withColumn(
            "change_1d_10y", difference("y_10y", lag("y_10y").over(curve_window()))
        )
    )


def curve_metrics(yields: DataFrame) -> DataFrame:
    """Compute curve metrics for a set of yields, such as the current values or a point-in-time snapshot."""
    return with_curve_metrics(benchmark_yields(yields, KEY_YIELDS))


def latest_key_deliveries(observations: DataFrame) -> DataFrame:
    """Return each benchmark yield's latest valid delivery per curve and date, as a struct sortable by delivery order."""
    delivery = struct(*DELIVERY_ORDER)
    return (
        valid_observations(observations)
        .filter(is_benchmark(KEY_YIELDS))
        .groupBy(*CURVE_DATE_KEY)
        .agg(
            *[
                F.max(value_at_benchmark(name, delivery)).alias(name)
                for name in KEY_YIELDS
            ]
        )
    )


def metrics_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute curve metrics from rows whose benchmark columns contain delivery structs."""
    return with_curve_metrics(
        deliveries.withColumns({name: col(name).yield_pct for name in KEY_YIELDS})
    )


def metrics_as_of(observations: DataFrame, known_at: datetime) -> DataFrame:
    """Compute curve metrics using only files modified at or before ``known_at``."""
    return metrics_from_deliveries(
        latest_key_deliveries(
            observations.filter(col("file_modified_at") <= instant(known_at))
        )
    )
