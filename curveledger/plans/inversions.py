"""Yield curve inversions: episodes, breadth across curves, and accuracy as a recession signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    median,
    struct,
    trunc,
)

from curveledger.functions.yields import curve_shape, difference
from curveledger.operators.timeline import cumulative_window
from curveledger.operators.versions import open_versions
from curveledger.plans.current import curve_window, benchmark_yields, daily_spreads

CURVE_MONTH = ["curve_id", "month_start"]

# Maps each standard inversion signal to its short leg, which is subtracted from the 10-year yield.
SIGNALS = {"10y_2y": "y_2y", "10y_3m": "y_3m"}


def filter_known_labels(recession_labels: DataFrame) -> DataFrame:
    """Filter to curve months with a known recession outcome."""
    return recession_labels.filter("recession_ahead IN (0, 1)")


def inversion_episodes(history: DataFrame) -> DataFrame:
    """Return each run of consecutive inverted dates per curve, with its depth and recovery date."""
    spread = col("spread_10y_2y")
    deepest = F.min(struct(spread, "curve_date"))
    return (
        daily_spreads(history)
        .withColumn(
            "episode", count_if(spread >= 0).over(cumulative_window(curve_window()))
        )
        .withColumn("next_date", lead("curve_date").over(curve_window()))
        .filter(spread < 0)
        .groupBy("curve_id", "episode")
        .agg(
            F.min("curve_date").alias("start_date"),
            F.max("curve_date").alias("end_date"),
            count("*").alias("inverted_dates"),
            deepest.spread_10y_2y.alias("deepest_spread"),
            deepest.curve_date.alias("deepest_date"),
            avg(spread).alias("mean_spread"),
            max_by("next_date", "curve_date").alias("recovered_date"),
        )
        .drop("episode")
    )


def inversion_breadth(history: DataFrame) -> DataFrame:
    """Count the inverted, flat and newly inverted curves per date, and compute the median spread across all curves.

    The exact median stores a count per distinct spread. Its memory is bounded because rounded spreads of in-range
    yields have at most 540,001 distinct values.
    """
    spread = col("spread_10y_2y")
    is_inverted = spread < 0
    return (
        daily_spreads(history)
        .withColumn("was_upright", lag(spread).over(curve_window()) >= 0)
        .groupBy("curve_date")
        .agg(
            count("*").alias("curves"),
            count_if(is_inverted).alias("inverted_curves"),
            count_if(curve_shape(spread) == "flat").alias("flat_curves"),
            (count_if(is_inverted) / count("*")).alias("inverted_share"),
            count_if(is_inverted & col("was_upright")).alias("newly_inverted"),
            median(spread).alias("median_spread"),
        )
    )


def inversion_scorecard(history: DataFrame, recession_labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix, hit rate and false alarm rate per curve and signal.

    A month predicts a recession if the spread was negative on more than half of its dates.
    """
    spreads = benchmark_yields(
        open_versions(history), ["y_10y", *SIGNALS.values()]
    ).select(
        "curve_id",
        trunc("curve_date", "month").alias("month_start"),
        *[
            difference("y_10y", short_leg).alias(signal)
            for signal, short_leg in SIGNALS.items()
        ],
    )
    monthly_signals = (
        spreads.unpivot(CURVE_MONTH, list(SIGNALS), "signal", "spread")
        .filter("spread IS NOT NULL")
        .groupBy(*CURVE_MONTH, "signal")
        .agg((2 * count_if(col("spread") < 0) > count("*")).alias("warns"))
    )
    predicted = col("warns")
    actual = col("recession_ahead") == 1
    return (
        monthly_signals.join(filter_known_labels(recession_labels), CURVE_MONTH)
        .groupBy("curve_id", "signal")
        .agg(
            count_if(predicted & actual).alias("hits"),
            count_if(predicted & ~actual).alias("false_alarms"),
            count_if(~predicted & actual).alias("misses"),
            count_if(~predicted & ~actual).alias("quiet_months"),
        )
        .withColumn("hit_rate", expr("try_divide(hits, hits + misses)"))
        .withColumn(
            "false_alarm_rate",
            expr("try_divide(false_alarms, false_alarms + quiet_months)"),
        )
    )
