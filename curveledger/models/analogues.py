"""Historical analogues: nearest neighbours of each curve's latest day among the earlier days of all curves."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, posexplode

from curveledger.domain import KEY_YIELDS
from curveledger.operators.neighbours import find_nearest_earlier_points
from curveledger.operators.skew import max_per_key
from curveledger.plans.current import complete_days
from curveledger.session import materialize

MATCHES = 5
MIN_DAYS_EARLIER = 30

# The distance at each rank exceeds that of an exact search by at most 5 percent plus half a basis point.
RELATIVE_ERROR = 0.05
ABSOLUTE_ERROR_PCT = 0.005

# Curves span roughly three dimensions, each a few percentage points wide, so n curves are about this / n**(1/3) apart.
_TYPICAL_EXTENT_PCT = 4.0


def similar_past_curves(
    history: DataFrame,
    num_matches: int = MATCHES,
    min_days_earlier: int = MIN_DAYS_EARLIER,
) -> DataFrame:
    """Find the earlier days nearest, by Euclidean distance, to each curve's latest day that has all key yields."""
    curve_days = materialize(complete_days(history, KEY_YIELDS), "curve-days")
    latest = max_per_key(curve_days, ["curve_id"], ["curve_date", *KEY_YIELDS])
    queries = latest.withColumn("cutoff", date_sub("curve_date", min_days_earlier))
    points = curve_days.withColumnsRenamed({"curve_id": "id", "curve_date": "day"})
    radius = _TYPICAL_EXTENT_PCT / max(curve_days.count(), 1) ** (1 / 3)
    neighbours = find_nearest_earlier_points(
        queries,
        points,
        KEY_YIELDS,
        num_matches,
        radius,
        RELATIVE_ERROR,
        ABSOLUTE_ERROR_PCT,
    )
    return (
        queries.join(neighbours, [*KEY_YIELDS, "cutoff"])
        .select("curve_id", "curve_date", posexplode("matches").alias("index", "match"))
        .select(
            "curve_id",
            (col("index") + 1).alias("match_rank"),
            "curve_date",
            col("match.id").alias("match_curve_id"),
            col("match.day").alias("match_date"),
            "match.distance",
        )
    )
