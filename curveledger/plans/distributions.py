"""Approximate distributions across all curves, computed with mergeable sketches of bounded size."""

import math
from bisect import bisect_right

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from curveledger.domain import CURVE_DATE_KEY, OBSERVATION_KEY
from curveledger.functions.instants import utc_date, utc_midnight
from curveledger.functions.yields import is_finite
from curveledger.operators.timeline import Running, Timeline
from curveledger.plans.current import daily_spreads
from curveledger.session import materialize

YIELD_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Limits the relative rank error of percentile_approx to 0.001.
_QUANTILE_ACCURACY = 1_000

# HyperLogLog sketches with 2**15 registers estimate distinct counts with a standard error of 0.6 percent.
_DISTINCT_SKETCH_BITS = 15

_PERCENTILE_STEPS = 500


def approx_yield_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate quantiles of all finite yields per maturity and year, including yields that fail the range rule."""
    quantiles = percentile_approx(
        "yield_pct", list(YIELD_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        observations.filter("curve_date IS NOT NULL AND maturity_months IS NOT NULL")
        .filter(is_finite(col("yield_pct")))
        .groupBy("maturity_months", year("curve_date").alias("curve_year"))
        .agg(
            count("*").alias("observations"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(YIELD_QUANTILES)
            ],
        )
    )


def approx_reload_redundancy(observations: DataFrame) -> DataFrame:
    """Compare delivered row counts with daily, rolling 7-day and cumulative distinct key estimates per load date.

    Observations are scanned once to build daily HyperLogLog sketches, which are merged for the longer windows.
    """
    daily_sketches = (
        observations.filter("curve_date IS NOT NULL AND maturity_months IS NOT NULL")
        .groupBy(utc_date("ingested_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _DISTINCT_SKETCH_BITS).alias(
                "keys"
            ),
        )
    )
    running_totals = Timeline([], "midnight", slice_rows=30).running(
        daily_sketches.withColumn("midnight", utc_midnight("day")),
        rows_so_far=Running.sum(col("rows")),
        keys_so_far=Running(col("keys"), hll_union_agg, hll_union),
    )
    daily_stats = struct(
        col("rows").alias("delivered_rows"),
        col("rows_so_far").alias("delivered_rows_total"),
        hll_sketch_estimate("keys").alias("keys_day"),
        hll_sketch_estimate("keys_so_far").alias("keys_total"),
    )
    return (
        running_totals.select("day", "keys", daily_stats.alias("figures"))
        .withColumn("load_date", explode(sequence("day", date_add("day", 6))))
        .groupBy("load_date")
        .agg(
            F.max(when(col("day") == col("load_date"), col("figures"))).alias(
                "figures"
            ),
            hll_sketch_estimate(hll_union_agg("keys")).alias("keys_7d"),
        )
        .filter("figures IS NOT NULL")
        .select("load_date", "figures.*", "keys_7d")
        .select(
            "load_date",
            "delivered_rows",
            "delivered_rows_total",
            "keys_day",
            "keys_7d",
            "keys_total",
        )
    )


def approx_spread_percentile(history: DataFrame) -> DataFrame:
    """Return each daily spread with its percentile rank (fraction of all spreads at or below it), within 0.004."""
    spreads = materialize(daily_spreads(history), "spreads")
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    quantiles = spreads.agg(
        percentile_approx("spread_10y_2y", probabilities, _QUANTILE_ACCURACY)
    ).first()[0] or [0.0]

    edges = [-math.inf, *sorted(set(quantiles)), math.inf]
    bin_percentiles = lit(
        [bisect_right(quantiles, edge) / len(quantiles) for edge in edges]
    )
    binned = Bucketizer(
        splits=edges, inputCol="spread_10y_2y", outputCol="bin"
    ).transform(spreads)
    return binned.select(
        *CURVE_DATE_KEY,
        "spread_10y_2y",
        bin_percentiles[col("bin").cast("int")].alias("percentile"),
    )
