"""Point-in-time queries that return the data as it was known at a given timestamp."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from curveledger.plans import metrics, signals
from curveledger.plans import point_in_time as plans
from curveledger.sources.inputs import read_table

MID_DECEMBER = datetime(2024, 12, 18, tzinfo=timezone.utc)
MID_JANUARY = datetime(2025, 1, 15, tzinfo=timezone.utc)
START_OF_FEBRUARY = datetime(2025, 2, 1, tzinfo=timezone.utc)
REPLAYED_YEAR = 2024


def yields_as_of(
    spark: SparkSession, data_dir: str, known_at: datetime = MID_DECEMBER
) -> DataFrame:
    """Read every yield as of ``known_at``.

    Returns one row per version valid at that time. ``start_at`` is inclusive and ``end_at`` is exclusive.
    """
    return plans.yields_as_of(read_table(spark, data_dir, "yield_history"), known_at)


def metrics_as_of(
    spark: SparkSession, data_dir: str, known_at: datetime = START_OF_FEBRUARY
) -> DataFrame:
    """Compute each curve's daily inversion indicators as of ``known_at``, using only the observations.

    Returns one row per curve and date. Files modified after ``known_at`` are ignored.
    """
    return metrics.metrics_as_of(
        read_table(spark, data_dir, "yield_observations"), known_at
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the yield as of each backtest request's timestamp, along with the current yield.

    Returns one row per request, with nulls where no yield was known. ``revision`` is the look-ahead error that a
    backtest on current data would introduce.
    """
    requests = read_table(spark, data_dir, "asof_requests")
    history = read_table(spark, data_dir, "yield_history")
    return plans.point_in_time_lookup(requests, history)


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest recession spread available as of each backtest request's timestamp.

    Returns one row per request. The lookback is unbounded, and the signal is null if no date had both yields by then.
    """
    requests = read_table(spark, data_dir, "asof_requests")
    history = read_table(spark, data_dir, "yield_history")
    return signals.backtest_signals(requests, history)


def monthly_vintages(
    spark: SparkSession, data_dir: str, year: int = REPLAYED_YEAR
) -> DataFrame:
    """Summarize each curve's inversion history as of the start of each month of ``year`` and at year end.

    Returns one row per curve and as-of time, with the latest spread and the number of consecutive inverted dates.
    """
    as_of_times = [
        datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
        for month in range(13)
    ]
    return plans.inversion_vintages(
        read_table(spark, data_dir, "yield_history"), as_of_times
    )


def vintage_diff(
    spark: SparkSession,
    data_dir: str,
    old_known_at: datetime = MID_DECEMBER,
    new_known_at: datetime = MID_JANUARY,
) -> DataFrame:
    """List the yields that were added, revised or removed between two points in time.

    Returns one row per key whose yield differs. Yields that changed and then reverted are excluded.
    """
    return plans.vintage_diff(
        read_table(spark, data_dir, "yield_history"), old_known_at, new_known_at
    )


def spread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the histories of the 10-year and 2-year yields into a history of their spread.

    Returns one row per curve, date and validity interval with a constant spread.
    """
    return signals.spread_history(read_table(spark, data_dir, "yield_history"))


def signal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct what a live monitor of each curve's latest spread would have shown.

    Returns one row per curve and interval with a constant shape. Includes warnings that were later reversed by a
    revision and no longer appear in the current values.
    """
    return signals.signal_timeline(read_table(spark, data_dir, "yield_history"))
