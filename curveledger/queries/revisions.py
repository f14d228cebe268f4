"""Analysis of file deliveries and yield revisions."""

from pyspark.sql import DataFrame, SparkSession

from curveledger.plans import deliveries, distributions, revisions
from curveledger.sources.inputs import read_table


def reload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each delivered file by outcome.

    Returns one row per file. The invalid, superseded, new, revised and unchanged counts sum to its total row count.
    """
    return deliveries.reload_outcomes(read_table(spark, data_dir, "yield_observations"))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads containing observations older than those already loaded.

    Returns one row per load with late-arriving rows, showing how far out of order a feed can be.
    """
    return deliveries.late_deliveries(read_table(spark, data_dir, "yield_observations"))


def withdrawn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are still current but missing from their latest delivery.

    Returns one row per key. Deletes are never applied to the history, so a yield withdrawn by the source would
    otherwise go undetected.
    """
    return deliveries.withdrawn_values(read_table(spark, data_dir, "raw_yields"))


def approx_reload_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the approximate number of distinct keys loaded with the number of rows delivered.

    Returns one row per load date, with daily, weekly and cumulative counts. Row counts are exact; distinct counts are
    estimated from sketches.
    """
    return distributions.approx_reload_redundancy(
        read_table(spark, data_dir, "yield_observations")
    )


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the delivered yields, to evaluate the bounds of the range rule.

    Returns one row per maturity and year. Each quantile is an observed yield with at most 0.1 percent rank error.
    """
    return distributions.approx_yield_quantiles(
        read_table(spark, data_dir, "yield_observations")
    )


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency, magnitude and delay of yield revisions.

    Returns one row per curve and maturity, indicating how reliable the first published values are.
    """
    return revisions.revision_statistics(read_table(spark, data_dir, "yield_history"))


def revision_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many years back each curve's revisions extend.

    Returns one row per curve and number of years. A run detects revisions only in the years it fetches, so use this
    to choose its ``start_year``.
    """
    return revisions.revision_horizon(read_table(spark, data_dir, "yield_history"))


def revised_shape_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which revisions changed the curve's shape.

    Returns one row per curve and date. On these dates, a backtest on current data has look-ahead bias: it uses a
    signal that was not available at the time.
    """
    return revisions.revised_shape_flips(read_table(spark, data_dir, "yield_history"))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between each value's curve date and its first publication.

    Returns one row per curve and month, with exact percentiles in hours and the count of values with a lag of over a
    week.
    """
    return revisions.publication_lag(read_table(spark, data_dir, "yield_history"))
