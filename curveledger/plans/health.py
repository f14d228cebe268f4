"""Health checks that each curve's current data is non-empty, has unique keys and is fresh."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from curveledger.domain import (
    CURVE_DATE_KEY,
    KEY_YIELDS,
    MAX_AGE_DAYS,
    OBSERVATION_KEY,
    health_rules,
)
from curveledger.functions.yields import value_at_benchmark
from curveledger.operators.expectations import passes_all_rules
from curveledger.operators.skew import HotKeys

CURVE_DAYS_SCHEMA = (
    "curve_id bigint, curve_date date, row_count bigint, duplicate_keys bigint, "
    "y_3m double, y_2y double, y_10y double, y_30y double"
)
HEALTH_SCHEMA = (
    "curve_id bigint, row_count bigint, latest_curve_date date, duplicate_keys bigint, age_days int, "
    "not_empty boolean, unique_keys boolean, fresh_data boolean, healthy boolean"
)


def curve_days(current: DataFrame) -> DataFrame:
    """Aggregate current values per curve and date into the counts and yields used by health checks and metrics."""
    return HotKeys.find(CURVE_DATE_KEY, current).grouped(_aggregate_curve_days, current)


def _aggregate_curve_days(current: DataFrame) -> DataFrame:
    per_key = current.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("copies"), F.max("yield_pct").alias("yield_pct")
    )
    return per_key.groupBy(*CURVE_DATE_KEY).agg(
        F.sum("copies").alias("row_count"),
        count_if(col("copies") > 1).alias("duplicate_keys"),
        *[F.max(value_at_benchmark(name)).alias(name) for name in KEY_YIELDS],
    )


def duplicate_keys(current: DataFrame) -> DataFrame:
    """Return keys with multiple current rows, with the row count (``copies``) and whether their yields conflict."""
    return HotKeys.find(CURVE_DATE_KEY, current).grouped(_find_duplicate_keys, current)


def _find_duplicate_keys(current: DataFrame) -> DataFrame:
    return (
        current.groupBy(*OBSERVATION_KEY)
        .agg(
            count("*").alias("copies"),
            (F.min("yield_pct") != F.max("yield_pct")).alias("conflicting"),
        )
        .filter("copies > 1")
    )


def table_health(
    daily_stats: DataFrame, today: date, expected_curves: DataFrame | None = None
) -> DataFrame:
    """Compute each curve's row count, latest date, duplicate key count and age in days from ``curve_days`` output.

    Every ``curve_id`` in ``expected_curves`` is included, even if it has no data.
    """
    if expected_curves is not None:
        daily_stats = daily_stats.unionByName(
            expected_curves.select("curve_id"), allowMissingColumns=True
        )
    return daily_stats.groupBy("curve_id").agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        F.max("curve_date").alias("latest_curve_date"),
        coalesce(F.sum("duplicate_keys"), lit(0)).alias("duplicate_keys"),
        datediff(lit(today), F.max("curve_date")).alias("age_days"),
    )


def with_health_checks(
    health: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Add a boolean column per health rule and a ``healthy`` flag that is true when all rules pass."""
    rules = health_rules(max_age_days)
    return health.withColumns(
        {
            **{rule.name: rule.holds() for rule in rules},
            "healthy": passes_all_rules(rules),
        }
    )
