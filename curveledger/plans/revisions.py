"""Publication lag and revision analysis: how soon yields are published and how they change afterwards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    max_by,
    median,
    min_by,
    percentile,
    struct,
    trunc,
    when,
    year,
)

from curveledger.domain import CURVE_DATE_KEY, SERIES_KEY, SPREAD_LEGS, OBSERVATION_KEY
from curveledger.functions.instants import hours_between, utc_date, utc_midnight
from curveledger.functions.yields import (
    value_at_benchmark,
    curve_shape,
    difference,
    is_benchmark,
)
from curveledger.operators.skew import HotKeys
from curveledger.operators.versions import build_versions

LATE_AFTER_HOURS = 168


def _publication_sort_key() -> Column:
    """Return a sort key that orders versions by start time, breaking ties by descending yield."""
    return struct("start_at", -col("yield_pct"), "yield_pct")


def first_publications(history: DataFrame) -> DataFrame:
    """Return each observation's ``first_published_at`` and the ``yield_pct`` published at that time."""
    first_version = F.min(_publication_sort_key())
    return history.groupBy(*OBSERVATION_KEY).agg(
        first_version.start_at.alias("first_published_at"),
        first_version.yield_pct.alias("yield_pct"),
    )


def revision_outcomes(history: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return each observation's first publication and revision times, first and last yield, and revision count."""
    return (
        build_versions(
            history, OBSERVATION_KEY, "start_at", ["yield_pct"], hot=hot_keys
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("start_at").alias("first_published_at"),
            F.min("end_at").alias("first_revised_at"),
            min_by("yield_pct", "start_at").alias("first_yield_pct"),
            max_by("yield_pct", "start_at").alias("last_yield_pct"),
            count("end_at").alias("revisions"),
        )
    )


def revision_statistics(history: DataFrame) -> DataFrame:
    """Compute revision frequency, magnitude and time to first revision per curve and maturity."""
    net_change = when(
        col("revisions") > 0, F.abs(col("last_yield_pct") - col("first_yield_pct"))
    )
    hot_keys = HotKeys.find(CURVE_DATE_KEY, history)
    return (
        hot_keys.deal(revision_outcomes(history, hot_keys), "curve_id")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("dates"),
            count(net_change).alias("revised_dates"),
            F.sum("revisions").alias("revisions"),
            count_if(net_change == 0).alias("reverted_dates"),
            avg(net_change).alias("mean_abs_revision"),
            F.max(net_change).alias("max_abs_revision"),
            median(hours_between("first_published_at", "first_revised_at")).alias(
                "median_hours_to_revision"
            ),
        )
    )


def revision_horizon(history: DataFrame) -> DataFrame:
    """Count each curve's revisions by calendar years since the curve date, with the cumulative share."""
    years_back = year(utc_date("end_at")) - year("curve_date")
    by_curve = Window.partitionBy("curve_id")
    cumulative_share = F.sum("revisions").over(by_curve.orderBy("years_back")) / F.sum(
        "revisions"
    ).over(by_curve)
    return (
        build_versions(history, OBSERVATION_KEY, "start_at", ["yield_pct"])
        .filter("end_at IS NOT NULL")
        .groupBy("curve_id", years_back.alias("years_back"))
        .agg(count("*").alias("revisions"))
        .withColumn("share_within", cumulative_share)
    )


def revised_shape_flips(history: DataFrame) -> DataFrame:
    """Find dates whose current curve shape differs from the one first published.

    A backtest on current data has look-ahead bias on these dates.
    """
    first_yields = {
        leg: F.min(value_at_benchmark(leg, _publication_sort_key())).yield_pct
        for leg in SPREAD_LEGS
    }
    current_yields = {
        leg: F.max(when(col("end_at").isNull(), value_at_benchmark(leg)))
        for leg in SPREAD_LEGS
    }
    return (
        history.filter(is_benchmark(SPREAD_LEGS))
        .groupBy(*CURVE_DATE_KEY)
        .agg(
            difference(first_yields["y_10y"], first_yields["y_2y"]).alias(
                "first_spread"
            ),
            difference(current_yields["y_10y"], current_yields["y_2y"]).alias(
                "current_spread"
            ),
        )
        .withColumn("first_shape", curve_shape(col("first_spread")))
        .withColumn("current_shape", curve_shape(col("current_spread")))
        .filter("first_shape != current_shape")
        .withColumn(
            "signal_flipped", expr("'inverted' IN (first_shape, current_shape)")
        )
    )


def publication_lag(
    history: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Summarise the lag from curve date to first publication, per curve and month. The percentiles are exact."""
    lags = history.groupBy(*OBSERVATION_KEY).agg(
        hours_between(utc_midnight("curve_date"), F.min("start_at")).alias("hours")
    )
    percentiles = percentile("hours", [0.5, 0.95])
    return lags.groupBy(
        "curve_id", trunc("curve_date", "month").alias("month_start")
    ).agg(
        count("*").alias("published_values"),
        count_if(col("hours") > late_after_hours).alias("late_values"),
        percentiles[0].alias("median_lag_hours"),
        percentiles[1].alias("p95_lag_hours"),
        F.max("hours").alias("max_lag_hours"),
    )
