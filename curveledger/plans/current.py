"""Views of the current yields, used as inputs to the analyses.

Each view has one row per date for a curve or series, regardless of duplicates and versions in the history. Window
partitions by curve or series are therefore bounded by the number of dates, even for the largest curve.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from curveledger.domain import CURVE_DATE_KEY, SERIES_KEY, SPREAD_LEGS, OBSERVATION_KEY
from curveledger.functions.yields import value_at_benchmark, difference, is_benchmark
from curveledger.operators.skew import HotKeys, max_per_key
from curveledger.operators.versions import open_versions

CURRENT_SCHEMA = (
    "curve_id bigint, curve_date date, maturity_months double, maturity_label string, yield_pct double, "
    "source_file string, start_at timestamp"
)


def current_rows(history: DataFrame) -> DataFrame:
    """Return the open versions, keeping duplicates so the health check can detect them."""
    return open_versions(history).select(
        *OBSERVATION_KEY, "maturity_label", "yield_pct", "source_file", "start_at"
    )


def current_yields(history: DataFrame) -> DataFrame:
    """Return one current yield per curve, date and maturity, taking the maximum if several versions are open."""
    current = open_versions(history)
    return HotKeys.find(CURVE_DATE_KEY, current).grouped(_max_yield_per_key, current)


def current_series(history: DataFrame) -> DataFrame:
    """Return ``current_yields`` partitioned by curve, so curve and series windows need no further shuffle."""
    current = open_versions(history)
    hot_keys = HotKeys.find(CURVE_DATE_KEY, current)
    return hot_keys.deal(hot_keys.grouped(_max_yield_per_key, current), "curve_id")


def _max_yield_per_key(versions: DataFrame) -> DataFrame:
    return max_per_key(versions, OBSERVATION_KEY, ["yield_pct"])


def current_curves(history: DataFrame) -> DataFrame:
    """Return one row per curve and date with ``quotes``, an array of structs in ascending maturity order."""
    quotes = sort_array(collect_list(struct("maturity_months", "yield_pct")))
    return current_yields(history).groupBy(*CURVE_DATE_KEY).agg(quotes.alias("quotes"))


def benchmark_yields(
    df: DataFrame,
    benchmarks: Sequence[str],
    keys: Sequence[str] = tuple(CURVE_DATE_KEY),
) -> DataFrame:
    """Pivot the benchmark yields into columns, with one row per key (default: curve and date) that has any of them."""
    yield_cols = [F.max(value_at_benchmark(name)).alias(name) for name in benchmarks]
    return df.filter(is_benchmark(benchmarks)).groupBy(*keys).agg(*yield_cols)


def complete_days(history: DataFrame, benchmarks: Sequence[str]) -> DataFrame:
    """Return the curve dates that have a current yield for every given benchmark."""
    return benchmark_yields(open_versions(history), benchmarks).dropna(
        subset=list(benchmarks)
    )


def daily_spreads(history: DataFrame) -> DataFrame:
    """Compute the current 10-year minus 2-year spread for each curve date that has both yields."""
    spread = difference("y_10y", "y_2y").alias("spread_10y_2y")
    return complete_days(history, SPREAD_LEGS).select(*CURVE_DATE_KEY, spread)


def curve_window() -> WindowSpec:
    """Return a window partitioned by curve and ordered by date. Expects one row per curve and date."""
    return Window.partitionBy("curve_id").orderBy("curve_date")


def series_window() -> WindowSpec:
    """Return a window partitioned by curve and maturity and ordered by date. Expects one row per observation key."""
    return Window.partitionBy(*SERIES_KEY).orderBy("curve_date")
