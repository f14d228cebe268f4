"""Queries for full yield curves and their recession indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curveledger.domain import KEY_YIELDS
from curveledger.jobs import publish
from curveledger.plans import curves, distributions, inversions
from curveledger.plans.current import benchmark_yields, current_rows
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_table


def key_tenor_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current 3-month, 2-year, 10-year and 30-year yields into columns.

    Returns one row per curve and date that has at least one of these yields.
    """
    return benchmark_yields(
        current_rows(read_table(spark, data_dir, "yield_history")), KEY_YIELDS
    )


def daily_curve_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily key yields, spreads, curve shape and 10-year yield change.

    Returns one row per curve and date. An inverted curve, with the 10-year below the 2-year yield, is the classic
    recession indicator. Dates missing either yield are retained and counted.
    """
    return publish.publish_metrics(
        read_table(spark, data_dir, "yield_history"), scratch_folder(spark, "metrics")
    )


def curve_snapshot(
    spark: SparkSession, data_dir: str, on_or_before: date | None = None
) -> DataFrame:
    """Return all points for each curve's latest date, with an optional cutoff that applies to all curves.

    Maturities missing on that date are not filled from other dates.
    """
    return curves.latest_curves(
        current_rows(read_table(spark, data_dir, "yield_history")), on_or_before
    )


def curve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full curve for the latest date on or before each request's cutoff.

    Returns one row per request and point. A request without a cutoff gets the latest curve; one with a cutoff before
    the first date gets no rows.
    """
    requests = read_table(spark, data_dir, "asof_requests")
    history = read_table(spark, data_dir, "yield_history")
    return curves.curve_snapshots(requests, history)


def curve_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curve's latest yields with those from about a month earlier.

    Returns one row per curve and maturity quoted on either date.
    """
    return curves.curve_comparison(
        current_rows(read_table(spark, data_dir, "yield_history"))
    )


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the points of each curve and date into one row for charting and pricing.

    Maturities, labels and yields are parallel arrays, sorted by ascending maturity.
    """
    return curves.curve_points(read_table(spark, data_dir, "yield_history"))


def interpolated_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate curves onto a standard maturity grid.

    Returns one row per curve, date and grid point within the quoted range, interpolated linearly between the nearest
    quotes.
    """
    return curves.interpolated_curves(read_table(spark, data_dir, "yield_history"))


def zero_curve_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap discount factors and zero-coupon rates from each day's par yields.

    Returns one row per curve, date and quoted maturity that is a multiple of six months, for pricing cash flows.
    """
    return curves.zero_curve_bootstrap(read_table(spark, data_dir, "yield_history"))


def forward_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the implied forward rates between the maturities of each day's curve.

    Returns one row per curve, date and maturity interval. Falling forward rates show which part of the curve drives an
    inversion.
    """
    return curves.forward_rates(read_table(spark, data_dir, "yield_history"))


def inversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every episode in which a curve stayed inverted.

    Returns one row per episode, with its depth and recovery date. Dates without a spread do not end an episode.
    """
    return inversions.inversion_episodes(read_table(spark, data_dir, "yield_history"))


def inversion_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how widespread inversion is across all curves on each date.

    Returns one row per date, with the newly inverted curves and the exact median spread.
    """
    return inversions.inversion_breadth(read_table(spark, data_dir, "yield_history"))


def inversion_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the two classic inversion signals against subsequent recessions.

    Returns one row per curve and signal, with its hits, false alarms and misses counted by month.
    """
    history = read_table(spark, data_dir, "yield_history")
    labels = read_table(spark, data_dir, "recession_labels")
    return inversions.inversion_scorecard(history, labels)


def approx_spread_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each day's recession spread across all curves and dates.

    Returns one row per curve and date. ``percentile`` is within 0.004 of the fraction of spreads at or below the
    row's spread.
    """
    return distributions.approx_spread_percentile(
        read_table(spark, data_dir, "yield_history")
    )
