"""A smooth level, slope and curvature model of each day's curve (Nelson and Siegel, 1987)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from curveledger.domain import CURVE_DATE_KEY
from curveledger.plans.current import current_curves

MIN_POINTS = 5
DECAY_RANGE_MONTHS = (6.0, 60.0)

# The error has several local minima in the decay parameter, so run a full grid search in steps of 2 percent.
_DECAYS = np.geomspace(*DECAY_RANGE_MONTHS, 120)
_FITTED = ["level", "slope", "curvature", "decay_months", "rmse"]


def loadings(months: np.ndarray, decay_months: np.ndarray | float) -> np.ndarray:
    """Return the level, slope and curvature loadings at each maturity, stacked along a new last axis."""
    x = months / np.asarray(decay_months)[..., None]
    slope = -np.expm1(-x) / x
    return np.stack([np.ones_like(x), slope, slope - np.exp(-x)], axis=-1)


def curve_factor_fit(history: DataFrame) -> DataFrame:
    """Return the least-squares parameters and RMSE for each curve and date with enough positive maturities."""
    curve_days = (
        current_curves(history.where("maturity_months > 0"))
        .select(
            *CURVE_DATE_KEY,
            size("quotes").alias("points"),
            col("quotes.maturity_months").alias("months"),
            col("quotes.yield_pct").alias("yields"),
        )
        .where(col("points") >= MIN_POINTS)
    )
    schema = ", ".join(
        [
            "curve_id bigint, curve_date date, points int",
            *[f"{name} double" for name in _FITTED],
        ]
    )
    return curve_days.mapInPandas(_fit_batches, schema)


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, curve_days in batch.groupby("points"):
            fitted = fit_daily_curves(
                np.stack(curve_days["months"]), np.stack(curve_days["yields"])
            )
            yield curve_days[[*CURVE_DATE_KEY, "points"]].assign(
                **dict(zip(_FITTED, fitted.T))
            )


def fit_daily_curves(months: np.ndarray, yields: np.ndarray) -> np.ndarray:
    """Return level, slope, curvature, decay and RMSE for each row. All rows must have the same number of quotes."""
    errors = _grid_errors(months, yields)
    best_index = errors.argmin(axis=1)

    # Refine the minimum by parabolic interpolation through the best grid point and its neighbours.
    centre_index = best_index.clip(1, len(_DECAYS) - 2)
    left, centre, right = np.take_along_axis(
        errors, centre_index[:, None] + [-1, 0, 1], axis=1
    ).T
    second_diff = left - 2 * centre + right
    offset = np.divide(
        left - right,
        2 * second_diff,
        out=np.zeros_like(second_diff),
        where=second_diff > 0,
    )
    refined_decays = np.interp(centre_index + offset, np.arange(len(_DECAYS)), _DECAYS)

    grid_fit = _solve_least_squares(months, yields, _DECAYS[best_index])
    refined_fit = _solve_least_squares(months, yields, refined_decays)
    return np.where(refined_fit[:, -1:] < grid_fit[:, -1:], refined_fit, grid_fit)


def _grid_errors(months: np.ndarray, yields: np.ndarray) -> np.ndarray:
    """Return the residual sum of squares per row and decay. Rows with the same maturities share QR decompositions."""
    centred = yields - yields.mean(axis=1, keepdims=True)
    explained = np.empty((len(yields), len(_DECAYS)))
    maturity_sets, set_indices = np.unique(months, axis=0, return_inverse=True)
    for index, maturities in enumerate(maturity_sets):
        mask = set_indices == index
        basis = np.linalg.qr(loadings(maturities, _DECAYS))[0]
        explained[mask] = (centred[mask] @ basis[..., 1].T) ** 2 + (
            centred[mask] @ basis[..., 2].T
        ) ** 2
    return (centred**2).sum(axis=1, keepdims=True) - explained


def _solve_least_squares(
    months: np.ndarray, yields: np.ndarray, decays: np.ndarray
) -> np.ndarray:
    design_matrix = loadings(months, decays)
    factors = np.linalg.pinv(design_matrix, rcond=1e-13) @ yields[..., None]
    rmse = np.sqrt((((design_matrix @ factors)[..., 0] - yields) ** 2).mean(axis=1))
    return np.column_stack([factors[..., 0], decays, rmse])
