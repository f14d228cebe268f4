"""k-means for a few standardised features, initialised from a grid summary to converge in one or two full passes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

# The seeding grid has 33 bins per feature, narrow near the mean and wide in the tails: 35,937 cells for three features.
_GRID_STEPS_EACH_WAY = 16
_GRID_STEP = 0.2
_MAX_FEATURES = 3

_RESTARTS = 16
_MAX_PASSES = 300
_SETTLED_SHARE = 0.002


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the ``squared_distance`` to the nearest centre and that centre's ``index``."""
    candidates = []
    for index, centre in enumerate(centres.tolist()):
        squared_distance = sum(
            F.pow(col(name) - value, 2) for name, value in zip(features, centre)
        )
        candidates.append(
            struct(
                squared_distance.alias("squared_distance"), lit(index).alias("index")
            )
        )
    return array_min(array(*candidates))


def fit_centres(
    points: DataFrame, features: Sequence[str], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``count`` non-empty clusters and return their centres and means.

    Fewer clusters are returned only if there are fewer distinct points. Multiple restarts run on a fixed-size weighted
    grid summary; the best is then refined on all points until the fraction reassigned is within tolerance. Raises
    ``RuntimeError`` if it does not converge.
    """
    if len(features) > _MAX_FEATURES:
        raise ValueError(f"The seeding grid holds at most {_MAX_FEATURES} features.")
    centres = _initialize_centres(points, features, count)
    means, _, _ = _assign_clusters(points, features, centres, centres)
    for _ in range(_MAX_PASSES):
        previous, centres = centres, means
        means, reassigned_fraction, outlier = _assign_clusters(
            points, features, centres, previous
        )
        if len(means) < count and outlier is not None:
            means = np.vstack([means, outlier])
        elif len(means) == len(centres) and reassigned_fraction <= _SETTLED_SHARE:
            return centres, means
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def _assign_clusters(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    previous: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray | None]:
    """Run one pass and return the cluster means, the fraction reassigned, and a seed for a new cluster, if any."""
    point = struct(*features)
    clusters = (
        points.withColumns(
            {
                "_now": nearest_centre(features, centres),
                "_then": nearest_centre(features, previous),
            }
        )
        .groupBy(col("_now.index").alias("cluster"))
        .agg(
            F.count("*").alias("size"),
            count_if(col("_now.index") != col("_then.index")).alias("moved"),
            array(*map(avg, features)).alias("mean"),
            max_by(point, "_now.squared_distance").alias("farthest"),
            when(F.min(point) != F.max(point), F.max("_now.squared_distance")).alias(
                "spread"
            ),
        )
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.cluster)
    splittable = [cluster for cluster in clusters if cluster.spread is not None]
    outlier = (
        np.array(max(splittable, key=lambda cluster: cluster.spread).farthest)
        if splittable
        else None
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
        cluster.size for cluster in clusters
    )
    return (
        np.array([cluster.mean for cluster in clusters]),
        reassigned_fraction,
        outlier,
    )


def _initialize_centres(
    points: DataFrame, features: Sequence[str], count: int
) -> np.ndarray:
    def bin_feature(name: str) -> Column:
        bin_index = floor(asinh(name) / _GRID_STEP + 0.5)
        return greatest(
            least(bin_index, lit(_GRID_STEPS_EACH_WAY)), lit(-_GRID_STEPS_EACH_WAY)
        )

    means = [avg(name).alias(name) for name in features]
    cells = points.groupBy(*map(bin_feature, features)).agg(
        F.count("*").alias("_weight"), *means
    )
    summary = np.array(sorted(cells.select(*features, "_weight").collect()))
    rng = np.random.default_rng(0)
    runs = (
        _weighted_k_means(summary[:, :-1], summary[:, -1], count, rng)
        for _ in range(_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, count: int, random: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the cost and centres of one run with k-means++ initialisation (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = cells[:0], weights
    while len(centres) < count and sampling_weights.any():
        centres = np.vstack(
            [centres, random.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_PASSES):
        assignments = squared_distances(centres).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        previous, centres = centres, member_weights @ cells / member_weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous, centres):
            break
    return float(weights @ squared_distances(centres).min(axis=1)), centres
