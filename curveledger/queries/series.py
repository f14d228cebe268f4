"""Time series queries over the yields of each curve and maturity."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.plans import coverage, series
from curveledger.sources.inputs import read_table


def monthly_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily yields to monthly frequency.

    Returns one row per curve, maturity and month, with the open, close, low, high, mean and change.
    """
    return series.monthly_yield_summary(read_table(spark, data_dir, "yield_history"))


def rolling_yield_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day and one-year statistics for each yield.

    Returns one row per current yield. Windows are measured in calendar days and exclude future dates.
    """
    return series.rolling_yield_statistics(read_table(spark, data_dir, "yield_history"))


def largest_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest daily yield changes per curve and year.

    Each change is measured from the previous quoted date of the same maturity, regardless of the gap.
    """
    return series.largest_daily_moves(read_table(spark, data_dir, "yield_history"))


def suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-day spikes and stale quotes.

    Returns one row per flagged yield. Both anomalies pass the range rule, so no other check detects them.
    """
    return series.suspect_quotes(read_table(spark, data_dir, "yield_history"))


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' EWMA volatility and score each yield change against it.

    Returns one row per yield change. The variance is exponentially weighted over the full history.
    """
    return series.smoothed_volatility(read_table(spark, data_dir, "yield_history"))


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business days on which a curve should have been published but was not.

    Returns one row per gap between two quoted dates.
    """
    history = read_table(spark, data_dir, "yield_history")
    holidays = read_table(spark, data_dir, "market_holidays")
    return coverage.missing_business_days(history, holidays)


def calendar_filled_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series to the business calendar, forward-filling yields for at most a week.

    Returns one row per curve, business day and maturity. ``carried`` flags the forward-filled yields.
    """
    history = read_table(spark, data_dir, "yield_history")
    holidays = read_table(spark, data_dir, "market_holidays")
    return coverage.calendar_filled_yields(history, holidays)


def tenor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each maturity was introduced, suspended or discontinued.

    Returns one row per curve and maturity. Coverage is measured against the dates on which the curve has any quote.
    """
    return coverage.tenor_coverage(read_table(spark, data_dir, "yield_history"))
