"""Point-in-time queries on the yield history that keep backtests free of look-ahead bias from later revisions."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    max_by,
    posexplode,
    when,
)

from curveledger.domain import SPREAD_LEGS, OBSERVATION_KEY
from curveledger.functions.instants import instant
from curveledger.functions.yields import difference
from curveledger.operators.intervals import (
    find_interval_hot_keys,
    max_over_covering_intervals,
)
from curveledger.operators.versions import is_valid_at, versions_as_of
from curveledger.plans.current import benchmark_yields

# The maximum representable timestamp. Only open versions are valid at this time.
_END_OF_TIME = datetime.max.replace(tzinfo=timezone.utc)


def yields_as_of(history: DataFrame, known_at: datetime) -> DataFrame:
    """Return a snapshot of all yields as of ``known_at``."""
    return versions_as_of(history, known_at).select(
        *OBSERVATION_KEY, "maturity_label", "yield_pct", "start_at"
    )


def point_in_time_lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the yield as of each request's ``known_at``, the current yield, and the revision between them."""
    lookup_times = posexplode(array("known_at", instant(_END_OF_TIME))).alias(
        "question", "moment"
    )
    probes = requests.select("request_id", *OBSERVATION_KEY, lookup_times)
    hot_keys = find_interval_hot_keys(OBSERVATION_KEY, requests, history)
    known_yield, current_yield = (
        F.max(when(col("question") == index, col("yield_pct"))) for index in (0, 1)
    )
    return (
        max_over_covering_intervals(
            probes, history, OBSERVATION_KEY, "moment", ["yield_pct"], hot_keys
        )
        .groupBy("request_id")
        .agg(
            known_yield.alias("known_yield_pct"),
            current_yield.alias("current_yield_pct"),
        )
        .withColumn("revision", difference("current_yield_pct", "known_yield_pct"))
    )


def inversion_vintages(
    history: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return inversion statistics per curve as of each timestamp in ``as_of_times``."""
    vintage_key = ["curve_id", "known_at"]
    exploded = history.withColumn(
        "known_at", explode(array(*map(instant, as_of_times)))
    )
    spreads = (
        benchmark_yields(
            exploded.filter(is_valid_at(col("known_at"))),
            SPREAD_LEGS,
            [*vintage_key, "curve_date"],
        )
        .dropna(subset=SPREAD_LEGS)
        .select(*vintage_key, "curve_date", difference("y_10y", "y_2y").alias("spread"))
    )
    curve_date = col("curve_date")
    is_inverted = col("spread") < 0
    last_non_inverted = col("last_upright")
    return (
        spreads.withColumn(
            "last_upright",
            F.max(when(~is_inverted, curve_date)).over(
                Window.partitionBy(*vintage_key)
            ),
        )
        .groupBy(*vintage_key)
        .agg(
            count("*").alias("known_dates"),
            count_if(is_inverted).alias("inverted_dates"),
            F.max(curve_date).alias("signal_date"),
            max_by("spread", curve_date).alias("spread_10y_2y"),
            count_if(
                last_non_inverted.isNull() | (curve_date > last_non_inverted)
            ).alias("inverted_run"),
        )
    )


def vintage_diff(
    history: DataFrame, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Return the values that were 'added', 'removed' or 'revised' between two point-in-time snapshots."""
    in_old_snapshot = is_valid_at(instant(old_as_of))
    in_new_snapshot = is_valid_at(instant(new_as_of))
    old = col("old_yield_pct")
    new = col("new_yield_pct")
    return (
        history.filter(in_old_snapshot | in_new_snapshot)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(when(in_old_snapshot, col("yield_pct"))).alias("old_yield_pct"),
            F.max(when(in_new_snapshot, col("yield_pct"))).alias("new_yield_pct"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_type",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("revised"),
        )
        .withColumn("revision", difference(new, old))
    )
