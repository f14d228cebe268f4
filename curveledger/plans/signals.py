"""The point-in-time 10-year minus 2-year recession signal, computed without look-ahead bias."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from curveledger.domain import CURVE_DATE_KEY, SPREAD_LEGS
from curveledger.functions.yields import (
    value_at_benchmark,
    curve_shape,
    difference,
    is_benchmark,
)
from curveledger.operators.intervals import (
    find_interval_hot_keys,
    drop_empty_intervals,
    build_step_function,
)
from curveledger.operators.known_days import latest_known_day
from curveledger.operators.skew import HotKeys
from curveledger.operators.timeline import Timeline
from curveledger.session import materialize


def spread_history(history: DataFrame) -> DataFrame:
    """Build the spread's version history per curve and date. Intervals with a missing leg have no version."""
    return _build_spread_versions(history, ["spread_10y_2y"]).transform(_with_shape)


def backtest_signals(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest spread on or before each request's ``curve_date``, as of its ``known_at``.

    Identical lookups are deduplicated so that each is computed once.
    """
    lookup_key = ["curve_id", "known_at", "cutoff"]
    lookups = requests.withColumn(
        "cutoff", coalesce("curve_date", lit(date.max))
    ).select("request_id", *lookup_key)
    signals = materialize(_build_spread_versions(history, SPREAD_LEGS), "signals")
    matches = HotKeys.find(["curve_id"], requests, signals).apart(
        partial(_find_latest_signals, split=False),
        partial(_find_latest_signals, split=True),
        lookups.filter("known_at IS NOT NULL").select(*lookup_key).distinct(),
        signals,
    )
    joined = (
        lookups.distinct()
        .join(matches, lookup_key, "left")
        .select("request_id", "signal_date", *SPREAD_LEGS)
    )
    return joined.transform(_with_spread).transform(_with_shape)


def signal_timeline(history: DataFrame) -> DataFrame:
    """Return the intervals in which a curve's latest known spread kept the same shape, as seen by a live monitor.

    ``signal_date`` and ``spread_10y_2y`` are the values at the start of the interval. Intervals without a spread are
    omitted.
    """

    def build_intervals(signals: DataFrame, timeline: Timeline) -> DataFrame:
        change_times = signals.select(
            "curve_id", explode(array("start_at", "end_at")).alias("known_at")
        )
        lookups = change_times.dropna().distinct().withColumn("cutoff", lit(date.max))
        latest_signals = lookups.join(
            _find_latest_signals(lookups, signals, timeline.split),
            lookups.columns,
            "left",
        )
        classified = latest_signals.transform(_with_spread).transform(_with_shape)
        return timeline.runs(
            classified, ["curve_shape"], first=["signal_date", "spread_10y_2y"]
        )

    return (
        Timeline(["curve_id"], "known_at")
        .apply(
            materialize(_build_spread_versions(history, SPREAD_LEGS), "signals"),
            build_intervals,
        )
        .filter("curve_shape IS NOT NULL")
        .select(
            "curve_id",
            "start_at",
            "end_at",
            "curve_shape",
            "signal_date",
            "spread_10y_2y",
        )
    )


def _with_spread(legs: DataFrame) -> DataFrame:
    return legs.withColumn("spread_10y_2y", difference("y_10y", "y_2y"))


def _with_shape(spreads: DataFrame) -> DataFrame:
    return spreads.withColumn("curve_shape", curve_shape(col("spread_10y_2y")))


def _build_spread_versions(
    history: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the intervals per curve and date in which both spread legs exist and ``tracked_columns`` are unchanged."""
    leg_columns = [value_at_benchmark(leg).alias(leg) for leg in SPREAD_LEGS]
    legs = drop_empty_intervals(history.filter(is_benchmark(SPREAD_LEGS))).select(
        *CURVE_DATE_KEY, "start_at", "end_at", *leg_columns
    )

    def build_intervals(versions: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.runs(
            build_step_function(versions, timeline, SPREAD_LEGS).transform(
                _with_spread
            ),
            tracked_columns,
        )

    intervals = Timeline(CURVE_DATE_KEY, "moment").apply(
        legs, build_intervals, find_interval_hot_keys(CURVE_DATE_KEY, legs)
    )
    return intervals.dropna(subset=list(tracked_columns)).select(
        *CURVE_DATE_KEY, "start_at", "end_at", *tracked_columns
    )


def _find_latest_signals(
    questions: DataFrame, signals: DataFrame, split: bool
) -> DataFrame:
    """Add the latest known signal's ``signal_date`` and legs to each as-of lookup, dropping unmatched lookups."""
    by_curve = Timeline(["curve_id"], "known_at", split=split)
    latest_dates = latest_known_day(
        questions, signals, by_curve, "curve_date", "cutoff"
    )
    # The matched date has a valid version at known_at, so the latest version started by then is still in effect.
    starts = signals.select(
        *CURVE_DATE_KEY, col("start_at").alias("known_at"), *SPREAD_LEGS
    )
    return (
        replace(by_curve, keys=CURVE_DATE_KEY)
        .look_up(latest_dates, starts)
        .withColumnRenamed("curve_date", "signal_date")
    )
