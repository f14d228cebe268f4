"""PCA of each curve's daily yield changes. The leading components are usually level, slope and curvature."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, count, covar_samp, lag

from curveledger.functions.yields import difference
from curveledger.plans.current import curve_window, complete_days

YIELDS = ["y_3m", "y_2y", "y_5y", "y_10y", "y_30y"]
COMPONENTS = 3
MIN_MOVES = 20

_SCHEMA = "curve_id bigint, component int, moves bigint, variance double, variance_share double, loadings array<double>"


def curve_principal_components(history: DataFrame) -> DataFrame:
    """Return the top three components of each curve with enough daily changes. Covariances are aggregated in Spark."""
    daily_changes = complete_days(history, YIELDS).select(
        "curve_id",
        *[
            difference(name, lag(name).over(curve_window())).alias(name)
            for name in YIELDS
        ]
    )
    upper_triangle = [
        covar_samp(left, right)
        for left, right in combinations_with_replacement(YIELDS, 2)
    ]
    return (
        daily_changes.dropna()
        .groupBy("curve_id")
        .agg(count("*").alias("moves"), array(*upper_triangle).alias("covariances"))
        .where((col("moves") >= MIN_MOVES) & (array_max("covariances") > 0))
        .mapInPandas(_decompose, _SCHEMA)
    )


def _decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    row_indices, column_indices = np.triu_indices(len(YIELDS))
    for curves in batches:
        covariance_matrices = np.zeros((len(curves), len(YIELDS), len(YIELDS)))
        covariance_matrices[:, row_indices, column_indices] = np.stack(
            curves["covariances"]
        )
        variances, eigenvectors = np.linalg.eigh(covariance_matrices, UPLO="U")
        variances = variances.clip(min=0)
        for component in range(1, COMPONENTS + 1):
            loadings = eigenvectors[..., -component]
            dominant_loading = np.take_along_axis(
                loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
            )
            yield curves[["curve_id", "moves"]].assign(
                component=component,
                variance=variances[:, -component],
                variance_share=variances[:, -component] / variances.sum(axis=1),
                loadings=list(loadings * np.sign(dominant_loading)),
            )
