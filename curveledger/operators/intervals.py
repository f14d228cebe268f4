"""Point-in-time lookups on validity intervals that avoid a Cartesian product of probes and intervals for hot keys.

Intervals run from ``start_at`` (inclusive) to ``end_at`` (exclusive; null if open-ended). Where they overlap, the
maximum value applies. A key's *step function* is the equivalent non-overlapping form: one row for each ``moment`` at
which a value may change, with the values in effect from then on, or nulls.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from curveledger.operators.skew import HotKeys
from curveledger.operators.timeline import Running, Timeline
from curveledger.operators.versions import is_valid_at
from curveledger.session import materialize

# Approximate number of probes and intervals per key at which pairwise comparison becomes too expensive.
INTERVAL_HOT_KEY_ROWS = 500

# Sentinel end for open-ended intervals, in microseconds; later than any timestamp.
_OPEN_END_MICROS = 1 << 62
_SIGN_BIT = 63


def drop_empty_intervals(intervals: DataFrame) -> DataFrame:
    """Return the intervals that are open-ended or have a positive duration."""
    return intervals.filter("end_at IS NULL OR end_at > start_at")


def find_interval_hot_keys(keys: Sequence[str], *tables: DataFrame) -> HotKeys:
    """Find the keys with too many rows in the probe and interval tables for pairwise comparison."""
    return HotKeys.find(keys, *tables, at_most_rows=INTERVAL_HOT_KEY_ROWS)


def build_step_function(
    intervals: DataFrame, timeline: Timeline, values: Sequence[str]
) -> DataFrame:
    """Convert non-empty intervals with finite numeric ``values`` to a step function. Hot keys need a split ``timeline``."""
    build_steps = (
        _build_steps_by_level if timeline.split else _build_steps_by_comparison
    )
    return build_steps(intervals, list(timeline.keys), values).withColumnRenamed(
        "moment", timeline.at
    )


def _build_steps_by_comparison(
    intervals: DataFrame, keys: list[str], values: Sequence[str]
) -> DataFrame:
    """Build steps for keys with few intervals by checking every interval at each endpoint."""

    def build_step(timestamp: Column) -> Column:
        started = F.filter("spans", lambda interval: interval.start_at <= timestamp)
        active = F.filter(
            started,
            lambda interval: interval.end_at.isNull() | (timestamp < interval.end_at),
        )
        return struct(
            timestamp.alias("moment"),
            *[array_max(active[name]).alias(name) for name in values],
        )

    endpoints = array_compact(array_union("spans.start_at", "spans.end_at"))
    grouped_df = intervals.groupBy(*keys).agg(
        collect_list(struct("start_at", "end_at", *values)).alias("spans")
    )
    return grouped_df.select(*keys, inline(transform(endpoints, build_step)))


def _build_steps_by_level(
    intervals: DataFrame, keys: list[str], values: Sequence[str]
) -> DataFrame:
    """Build steps for any number of intervals by forward-filling each interval tree level and taking the maximum."""
    tree, levels = _build_interval_tree(intervals, keys, values)
    endpoints = (
        _explode_endpoints(tree)
        .filter(col("_micros") < _OPEN_END_MICROS)
        .withColumn("moment", timestamp_micros("_micros"))
    )
    level_steps = _search_levels(
        tree, endpoints.select(*keys, "_level", "moment"), keys, "moment", values
    )

    # In a level's column, null means no change and negative infinity means no value.
    no_value = lit(-math.inf)
    changes = {
        f"{name}_{level}": F.max(when(col("_level") == level, coalesce(name, no_value)))
        for name in values
        for level in levels
    }
    pivoted_df = level_steps.groupBy(*keys, "moment").agg(
        *[change.alias(column) for column, change in changes.items()]
    )
    filled_df = Timeline(keys, "moment").running(
        pivoted_df, **{column: Running.last(col(column)) for column in changes}
    )
    maxima = {
        name: greatest(no_value, *[f"{name}_{level}" for level in levels])
        for name in values
    }
    return filled_df.select(
        *keys,
        "moment",
        *[nullif(value, no_value).alias(name) for name, value in maxima.items()],
    )


def _build_interval_tree(
    intervals: DataFrame, keys: list[str], values: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Return a relational interval tree (Kriegel, Poetke and Seidl, 2000) and its populated levels (at most 64).

    An interval's ``_level`` is the highest bit in which its start and end differ, and the bits from there up identify
    its fork node. Intervals with the same fork node share a timestamp, so those with equal values are merged.
    """
    end_micros = coalesce(unix_micros("end_at"), lit(_OPEN_END_MICROS))
    merged_df = (
        intervals.withColumns({"_start": unix_micros("start_at"), "_end": end_micros})
        .withColumn("_level", expr("length(bin(_start ^ _end)) - 1"))
        .groupBy(
            *keys, "_level", expr("shiftright(_end, _level)").alias("_fork"), *values
        )
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"))
    )
    tree = materialize(merged_df.drop("_fork"), "interval-tree")
    return tree, sorted(tree.agg(collect_set("_level")).first()[0]) or [0]


def _explode_endpoints(tree: DataFrame) -> DataFrame:
    return tree.withColumn("_micros", explode(array("_start", "_end"))).drop(
        "_start", "_end"
    )


def _search_levels(
    tree: DataFrame,
    probes: DataFrame,
    keys: list[str],
    time_col: str,
    values: Sequence[str],
) -> DataFrame:
    """Return each probe with the maximum values over the intervals of its key and ``_level`` that cover ``time_col``.

    A fork node spans two blocks of 2**level microseconds, with all its starts in the first and all its ends in the
    second. A probe in the first block takes the maximum over intervals already started; one in the second, over
    intervals that end later. Both are running maxima, the second in reverse time order.
    """
    micros = col("_micros")
    in_end_block = (getbit(micros, col("_level")) == 1) != (col("_level") == _SIGN_BIT)
    sweep_columns = {
        "_block": expr("shiftright(_micros, _level)"),
        "_position": timestamp_micros(when(in_end_block, -micros).otherwise(micros)),
        # Break timestamp ties so that starts are inclusive and ends are exclusive.
        "_goes_last": isnull(time_col) == in_end_block,
    }
    events_df = _explode_endpoints(tree).unionByName(
        probes.withColumn("_micros", unix_micros(time_col)), allowMissingColumns=True
    )
    running_max_df = Timeline(
        [*keys, "_level", "_block"], "_position", ["_goes_last"]
    ).running(
        events_df.withColumns(sweep_columns),
        **{name: Running.max(col(name)) for name in values},
    )
    return running_max_df.filter(isnotnull(time_col)).select(*probes.columns, *values)


def max_over_covering_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return each distinct probe with the maximum of each of ``values`` over its key's intervals covering ``time_col``.

    Unmatched probes are kept with null values. ``hot_keys`` use an interval tree, whose cost grows with the number of
    probes plus intervals. The other keys are small enough to be joined directly.
    """

    def join_directly(probes_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
        maxima = [
            F.max(when(is_valid_at(col(time_col)), col(name))).alias(name)
            for name in values
        ]
        return (
            probes_df.join(intervals_df, list(keys), "left")
            .groupBy(*probes.columns)
            .agg(*maxima)
        )

    def search_interval_tree(
        probes_df: DataFrame, intervals_df: DataFrame
    ) -> DataFrame:
        tree, levels = _build_interval_tree(intervals_df, list(keys), values)
        level_probes = (
            probes_df.select(*keys, time_col)
            .dropna()
            .distinct()
            .withColumn("_level", explode(lit(levels)))
        )
        level_maxima = _search_levels(tree, level_probes, list(keys), time_col, values)
        maxima_df = level_maxima.groupBy(*keys, time_col).agg(
            *[F.max(name).alias(name) for name in values]
        )
        return (
            probes_df.distinct()
            .join(maxima_df, [*keys, time_col], "left")
            .select(*probes.columns, *values)
        )

    return hot_keys.apart(
        join_directly,
        search_interval_tree,
        probes,
        drop_empty_intervals(intervals).select(*keys, "start_at", "end_at", *values),
    )
