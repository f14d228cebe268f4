"""Domain definitions for the yield curve tables: keys, benchmark maturities and data quality rules."""

from curveledger.operators.expectations import Action, Rule

OBSERVATION_KEY = ["curve_id", "curve_date", "maturity_months"]
CURVE_DATE_KEY = ["curve_id", "curve_date"]
SERIES_KEY = ["curve_id", "maturity_months"]
FILE_KEY = ["curve_id", "source_file"]
LOAD_KEY = ["curve_id", "ingested_at"]
UPDATE_KEY = ["curve_id", "update_id"]

# Maps each benchmark yield column to its maturity in months.
BENCHMARK_MONTHS = {
    "y_3m": 3.0,
    "y_2y": 24.0,
    "y_5y": 60.0,
    "y_10y": 120.0,
    "y_30y": 360.0,
}
KEY_YIELDS = ["y_3m", "y_2y", "y_10y", "y_30y"]
SPREAD_LEGS = ["y_2y", "y_10y"]

# Inclusive bounds for valid yields, in percent.
MIN_YIELD_PCT = -2
MAX_YIELD_PCT = 25

# A curve is stale when its latest date is older than this.
MAX_AGE_DAYS = 7


def observation_rules(
    min_yield_pct: float = MIN_YIELD_PCT, max_yield_pct: float = MAX_YIELD_PCT
) -> tuple[Rule, ...]:
    """Return the row-level quality rules for observations, each with a name, predicate and action on violation."""
    return (
        Rule("valid_curve_date", "curve_date IS NOT NULL", Action.FAIL),
        Rule("known_maturity", "maturity_months IS NOT NULL", Action.FAIL),
        Rule(
            "yield_in_range",
            f"yield_pct BETWEEN {min_yield_pct} AND {max_yield_pct}",
            Action.DROP,
        ),
    )


OBSERVATION_RULES = observation_rules()
METRIC_RULES = (
    Rule("has_10y_and_2y", "y_10y IS NOT NULL AND y_2y IS NOT NULL", Action.WARN),
)


def health_rules(max_age_days: int = MAX_AGE_DAYS) -> tuple[Rule, ...]:
    """Return the aggregate quality rules for a curve's current values."""
    return (
        Rule("not_empty", "row_count > 0", Action.FAIL),
        Rule("unique_keys", "duplicate_keys = 0", Action.FAIL),
        Rule("fresh_data", f"age_days <= {max_age_days:d}", Action.FAIL),
    )
