"""Approximate nearest neighbour search over earlier low-dimensional points, with a guaranteed error bound."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    dense_rank,
    explode,
    explode_outer,
    floor,
    getbit,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from curveledger.session import materialize

_RADIUS_GROWTH = 4


def find_nearest_earlier_points(
    queries: DataFrame,
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    initial_radius: float,
    relative_error: float,
    absolute_error: float,
) -> DataFrame:
    """Find the ``k`` nearest points with ``day <= cutoff`` for each distinct query.

    Queries contain ``feature_cols`` and ``cutoff``; points contain ``feature_cols``, ``day`` and ``id``. The result
    adds ``matches``, an array of (distance, day, id), nearest first. The distance at each rank is at most
    ``(1 + relative_error) * exact_distance + absolute_error``.

    Each iteration joins the pending queries to the surrounding grid cells, then quadruples the search radius.
    Queries in dense regions therefore complete on a fine grid, before they can join to many points.
    """
    query_keys = [*feature_cols, "cutoff"]
    earliest_days = [row.day for row in points.select("day").orderBy("day").take(k)]
    expected_count = sum(
        ((col("cutoff") >= day).cast("int") for day in earliest_days), lit(0)
    )
    is_complete = size("matches") >= expected_count

    match_type = (
        points.select(array(struct(lit(0.0).alias("distance"), "day", "id")))
        .schema[0]
        .dataType
    )
    pending = (
        queries.select(*query_keys)
        .distinct()
        .withColumn("matches", array().cast(match_type))
    )
    completed = pending.limit(0)
    searched_radius = 0.0
    radius = initial_radius
    while True:
        # Distance error allowed for points beyond the radius already searched.
        tolerance = absolute_error + relative_error * searched_radius
        candidates = _candidates(pending, points, feature_cols, k, radius, tolerance)
        new_matches = candidates.filter(
            col("match.distance") <= (1 + relative_error) * radius + absolute_error
        )
        previous_matches = pending.select(
            *query_keys, explode_outer("matches").alias("match")
        )
        top_matches = materialize(
            _select_top_matches(previous_matches.union(new_matches), query_keys, k),
            "neighbours",
        )
        completed = completed.union(top_matches.filter(is_complete))
        pending = top_matches.filter(~is_complete)
        if pending.isEmpty():
            return completed
        searched_radius = radius
        radius = radius * _RADIUS_GROWTH


def _candidates(
    queries: DataFrame,
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    radius: float,
    tolerance: float,
) -> DataFrame:
    """Pair each query with every eligible point within ``radius``, or a representative within ``tolerance`` of it."""
    cell_width = 2 * radius
    corner = explode(sequence(lit(0), lit(2 ** len(feature_cols) - 1))).alias("_corner")
    lowest_cell = [floor((col(name) - radius) / cell_width) for name in feature_cols]
    neighbour_cell = [
        index + getbit("_corner", lit(bit)) for bit, index in enumerate(lowest_cell)
    ]
    query_cells = queries.select(*feature_cols, "cutoff", corner).withColumn(
        "_cell", xxhash64(*neighbour_cell)
    )

    # In a subcell no wider than the tolerance, the earliest k points satisfy every query that later ones could.
    subcell = [
        floor(col(name) * math.sqrt(len(feature_cols)) / tolerance)
        for name in feature_cols
    ]
    representatives = (
        points.withColumn(
            "_cell", xxhash64(*[floor(col(name) / cell_width) for name in feature_cols])
        )
        .join(query_cells.select("_cell").distinct(), "_cell", "left_semi")
        .withColumn(
            "_age",
            row_number().over(
                Window.partitionBy("_cell", *subcell).orderBy("day", "id")
            ),
        )
        .filter(col("_age") <= k)
        .select("_cell", "day", "id", struct(*feature_cols).alias("_point"))
    )
    distance = sqrt(
        sum(_squared(col(name) - col("_point")[name]) for name in feature_cols)
    )
    return (
        query_cells.join(representatives, "_cell")
        .filter("day <= cutoff")
        .select(
            *feature_cols,
            "cutoff",
            struct(distance.alias("distance"), "day", "id").alias("match")
        )
    )


def _squared(value: Column) -> Column:
    return value * value


def _select_top_matches(
    candidates: DataFrame, query_keys: list[str], k: int
) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy(*query_keys).orderBy(asc_nulls_last("match"))
    )
    return (
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") <= k)
        .groupBy(*query_keys)
        .agg(sort_array(collect_set("match")).alias("matches"))
    )
