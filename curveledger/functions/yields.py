"""Column expressions for yield spreads, curve shape classification and interpolation."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curveledger.domain import BENCHMARK_MONTHS, MAX_YIELD_PCT, MIN_YIELD_PCT

# Spreads and changes are rounded to four decimals. A curve is flat when its spread, in percentage points, is
# non-negative and below the threshold.
DIFFERENCE_DECIMALS = 4
FLAT_THRESHOLD_PCT = 0.10

# Round means, interpolations and forecasts to eight decimals to hide floating-point noise from summation order.
ESTIMATE_DECIMALS = 8


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Compute a rounded spread, change or revision in percentage points. Returns null if either yield is null."""
    left, right = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (minuend, subtrahend)
    )
    return F.round(left - right, DIFFERENCE_DECIMALS)


def round_estimate(value: Column) -> Column:
    """Round a computed yield or statistic to its published precision."""
    return F.round(value, ESTIMATE_DECIMALS)


def curve_shape(spread: Column) -> Column:
    """Classify a rounded 10Y-2Y spread as 'inverted', 'flat' or 'normal'. Returns null for null input."""
    return (
        when(spread >= FLAT_THRESHOLD_PCT, "normal")
        .when(spread >= 0, "flat")
        .when(spread < 0, "inverted")
    )


def is_yield_in_range(yield_pct: Column) -> Column:
    """Check whether a yield is within the valid range. NaN and infinite values are out of range."""
    return yield_pct.between(MIN_YIELD_PCT, MAX_YIELD_PCT)


def is_finite(yield_pct: Column) -> Column:
    """Check whether a yield is finite. This also excludes NaN, which Spark orders above infinity."""
    return F.abs(yield_pct) < math.inf


def is_benchmark(names: Iterable[str]) -> Column:
    """Check whether a row's ``maturity_months`` matches any of the named benchmarks."""
    return col("maturity_months").isin([BENCHMARK_MONTHS[name] for name in names])


def value_at_benchmark(name: str, value: Column | None = None) -> Column:
    """Return ``value`` (default ``yield_pct``) for rows at the named benchmark maturity, otherwise null."""
    return when(
        col("maturity_months") == BENCHMARK_MONTHS[name],
        col("yield_pct") if value is None else value,
    )


def interpolate(months: Column, lower: Column, upper: Column) -> Column:
    """Linearly interpolate the yield at ``months`` between two (maturity_months, yield_pct) structs."""
    weight = (months - lower.maturity_months) / (
        upper.maturity_months - lower.maturity_months
    )
    interpolated = lower.yield_pct + (upper.yield_pct - lower.yield_pct) * weight
    return when(months == upper.maturity_months, upper.yield_pct).otherwise(
        interpolated
    )
