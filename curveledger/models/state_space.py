"""A small factor model with missing values, fitted inside a task by Kalman smoothing and expectation-maximisation."""

from typing import NamedTuple

import numpy as np

# Fitting has converged when an iteration changes the fitted values and their predictive standard deviations by less
# than this fraction of those standard deviations on average.
_TOLERANCE = 0.004
_MAX_ROUNDS = 1000
_ITERATIONS_PER_HALVING = 50

# Initial values, and priors that dominate for short series: daily shocks of 5 and noise of 2 basis points.
_PRIOR_SHOCK_VARIANCE = 0.05**2
_PRIOR_NOISE_VARIANCE = 0.02**2
_PRIOR_DAYS = 3

# Quotes more than this many standard deviations from the fit, such as data entry errors, are downweighted.
_OUTLIER_DEVIATIONS = 4.0


class FactorModel(NamedTuple):
    """values = offsets + loadings @ factors + noise; factors = persistence * previous factors + shocks."""

    offsets: np.ndarray
    noise_variances: np.ndarray
    persistence: np.ndarray
    shock_covariance: np.ndarray
    factors: np.ndarray
    covariances: np.ndarray


def fit_factor_model(
    values: np.ndarray, loadings: np.ndarray, extra_variance: np.ndarray
) -> FactorModel:
    """Fit the model to a matrix of days by series, with NaN for missing values.

    ``extra_variance`` is known noise variance added to the estimated one. Parameters are estimated from the days with
    observations, treating each gap as a single multi-step transition, and then used to smooth all days.
    """
    days = np.flatnonzero(~np.isnan(values).all(axis=1))
    params = _estimate_parameters(
        values[days], loadings, extra_variance[days], np.diff(days, append=days[-1] + 1)
    )
    weights = np.zeros(values.shape)
    weights[days] = params.trust
    unit_gaps = np.ones(len(values), int)
    factors, covariances, _ = _smooth(
        values, loadings, extra_variance, unit_gaps, params._replace(trust=weights)
    )
    return FactorModel(
        params.offsets,
        params.noise,
        params.persistence,
        params.shocks,
        factors,
        covariances,
    )


class _Parameters(NamedTuple):
    offsets: np.ndarray
    noise: np.ndarray
    persistence: np.ndarray
    shocks: np.ndarray
    trust: np.ndarray


def _estimate_parameters(
    values: np.ndarray,
    loadings: np.ndarray,
    extra_variance: np.ndarray,
    gaps: np.ndarray,
) -> _Parameters:
    """Run damped EM. Outlier weights can cause oscillation, so halve the step size on each reversal and periodically."""
    is_observed = ~np.isnan(values)
    num_factors = loadings.shape[1]
    noise = np.full(len(loadings), _PRIOR_NOISE_VARIANCE)
    shocks = np.eye(num_factors) * _PRIOR_SHOCK_VARIANCE
    params = _Parameters(
        _column_medians(values),
        noise,
        np.ones(num_factors),
        shocks,
        is_observed.astype(float),
    )
    estimates, previous_delta, step_size = np.zeros((2, *values.shape)), 0.0, 1.0
    for iteration in range(_MAX_ROUNDS):
        factors, covariances, lag_covariances = _smooth(
            values, loadings, extra_variance, gaps, params
        )
        fitted = params.offsets + factors @ loadings.T
        fitted_variance = (
            covariances.reshape(len(values), -1) @ _outer_products(loadings).T
        )
        previous_estimates = estimates
        estimates = np.stack([fitted, np.sqrt(fitted_variance + params.noise)])
        delta = (estimates - previous_estimates) / estimates[1]
        if np.abs(delta).mean(axis=(1, 2)).max() < _TOLERANCE:
            return params
        if iteration > 2 and (
            np.sum(delta * previous_delta) < 0
            or iteration % _ITERATIONS_PER_HALVING == 0
        ):
            step_size /= 2
        pair_starts = np.flatnonzero(gaps[:-1] == 1)
        previous_delta = delta
        updated = _update_parameters(
            params,
            values - fitted,
            fitted_variance,
            factors,
            covariances,
            lag_covariances,
            pair_starts,
        )
        params = _Parameters(
            *(old + step_size * (new - old) for old, new in zip(params, updated))
        )
    raise RuntimeError(f"The factor model did not converge in {_MAX_ROUNDS} rounds.")


def _update_parameters(
    params: _Parameters,
    residuals: np.ndarray,
    fitted_variance: np.ndarray,
    factors: np.ndarray,
    covariances: np.ndarray,
    lag_covariances: np.ndarray,
    pair_starts: np.ndarray,
) -> _Parameters:
    """Run the M-step on the smoothed factors. ``pair_starts`` indexes the first of each pair of consecutive days."""
    is_observed = ~np.isnan(residuals)
    bias = _column_medians(residuals)
    squared_errors = np.nan_to_num(residuals - bias) ** 2
    cap = _OUTLIER_DEVIATIONS**2 * params.noise
    expected_sse = (
        is_observed * (np.minimum(squared_errors, cap) + fitted_variance)
    ).sum(axis=0)
    noise = (expected_sse + _PRIOR_DAYS * _PRIOR_NOISE_VARIANCE) / (
        is_observed.sum(axis=0) + _PRIOR_DAYS
    )
    params = params._replace(
        offsets=params.offsets + bias,
        noise=noise,
        trust=is_observed * cap / np.maximum(squared_errors, cap),
    )

    if not len(pair_starts):
        return params
    prev_moment = factors[pair_starts].T @ factors[pair_starts] + covariances[
        pair_starts
    ].sum(axis=0)
    next_moment = factors[pair_starts + 1].T @ factors[pair_starts + 1] + covariances[
        pair_starts + 1
    ].sum(axis=0)
    cross_moment = factors[pair_starts].T @ factors[pair_starts + 1] + lag_covariances[
        pair_starts
    ].sum(axis=0)
    # Least squares underestimates persistence by about 4 / n (Kendall, 1954).
    persistence = (
        cross_moment.diagonal() / prev_moment.diagonal() + 4 / len(pair_starts)
    ).clip(0, 1)
    cross_term = persistence[:, None] * cross_moment
    shock_scatter = (
        next_moment
        - cross_term
        - cross_term.T
        + np.outer(persistence, persistence) * prev_moment
    )
    prior = _PRIOR_DAYS * _PRIOR_SHOCK_VARIANCE * np.eye(len(persistence))
    return params._replace(
        persistence=persistence,
        shocks=(shock_scatter + prior) / (len(pair_starts) + _PRIOR_DAYS),
    )


def _smooth(
    values: np.ndarray,
    loadings: np.ndarray,
    extra_variance: np.ndarray,
    gaps: np.ndarray,
    params: _Parameters,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each day's smoothed factor mean, covariance, and cross-covariance with the next day's factors.

    ``gaps`` holds the number of time steps from each day to the next. This is the Kalman smoother in information
    form: the joint precision matrix of all days is block tridiagonal.
    """
    deviations = np.nan_to_num(values - params.offsets)
    precisions = params.trust / (params.noise + extra_variance)
    num_factors = loadings.shape[1]
    decay = (
        np.outer(params.persistence, params.persistence)
        ** np.arange(gaps.max() + 1)[:, None, None]
    )
    unique_gaps, gap_indices = np.unique(gaps[:-1], return_inverse=True)
    transition_precision = np.linalg.inv(
        params.shocks * decay.cumsum(axis=0)[unique_gaps - 1]
    )[gap_indices]
    # Symmetrise: only the upper off-diagonal blocks are stored, so rounding asymmetry would grow with every iteration.
    transition_precision = (transition_precision + transition_precision.mT) / 2

    diagonal = (precisions @ _outer_products(loadings)).reshape(
        -1, num_factors, num_factors
    )
    diagonal[0] += np.eye(num_factors)
    diagonal[1:] += transition_precision
    diagonal[:-1] += decay[gaps[:-1]] * transition_precision
    upper = np.zeros_like(diagonal)
    upper[:-1] = (
        -(params.persistence ** gaps[:-1, None])[:, :, None] * transition_precision
    )
    means, covariances, lag_covariances = _solve_block_tridiagonal(
        diagonal, upper, ((precisions * deviations) @ loadings)[:, :, None]
    )
    return means[:, :, 0], covariances, lag_covariances


def _solve_block_tridiagonal(
    diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the means, covariances and lag-one covariances from a block tridiagonal precision matrix.

    ``upper`` holds the blocks coupling each day to the next, and is zero for the last. Cyclic reduction eliminates all
    odd-indexed days at once and recurses on the rest, so the number of Python steps is logarithmic in the day count.
    """
    if len(diagonal) == 1:
        covariances = np.linalg.inv(diagonal)
        return covariances @ rhs, covariances, upper
    num_odd = len(diagonal) // 2
    num_interior = (len(diagonal) - 1) // 2
    even_to_odd = upper[:-1:2]
    odd_to_even = upper[1::2]
    conditional_cov = np.linalg.inv(diagonal[1::2])
    conditional_mean = conditional_cov @ rhs[1::2]
    prev_gain = -conditional_cov @ even_to_odd.mT
    next_gain = -conditional_cov @ odd_to_even

    reduced_diagonal = diagonal[::2].copy()
    reduced_upper = np.zeros_like(upper[::2])
    reduced_rhs = rhs[::2].copy()
    reduced_diagonal[:num_odd] += even_to_odd @ prev_gain
    reduced_diagonal[1:] += (odd_to_even.mT @ next_gain)[:num_interior]
    reduced_upper[:num_odd] = even_to_odd @ next_gain
    reduced_rhs[:num_odd] -= even_to_odd @ conditional_mean
    reduced_rhs[1:] -= (odd_to_even.mT @ conditional_mean)[:num_interior]

    # Pad with a trailing block of zeros, because the last day has no successor.
    means, covariances, lag_covariances = (
        np.zeros((len(array) + 1, *array.shape[1:])) for array in (rhs, upper, upper)
    )
    means[:-1:2], covariances[:-1:2], lag_covariances[:-1:2] = _solve_block_tridiagonal(
        reduced_diagonal, reduced_upper, reduced_rhs
    )
    cov_with_prev = (
        prev_gain @ covariances[:-2:2] + next_gain @ lag_covariances[:-2:2].mT
    )
    cov_with_next = prev_gain @ lag_covariances[:-2:2] + next_gain @ covariances[2::2]
    means[1:-1:2] = (
        conditional_mean + prev_gain @ means[:-2:2] + next_gain @ means[2::2]
    )
    covariances[1:-1:2] = (
        conditional_cov + cov_with_prev @ prev_gain.mT + cov_with_next @ next_gain.mT
    )
    lag_covariances[:-2:2], lag_covariances[1:-1:2] = cov_with_prev.mT, cov_with_next
    return means[:-1], covariances[:-1], lag_covariances[:-1]


def _outer_products(loadings: np.ndarray) -> np.ndarray:
    """Return one row per series with the flattened outer product of its loadings."""
    return (loadings[:, :, None] * loadings[:, None, :]).reshape(len(loadings), -1)


def _column_medians(values: np.ndarray) -> np.ndarray:
    """Return each column's median, ignoring NaNs. On small matrices ``np.nanmedian`` uses slow masked arrays."""
    sorted_values = np.sort(values, axis=0)
    counts = (~np.isnan(values)).sum(axis=0)
    columns = np.arange(values.shape[1])
    return (
        sorted_values[(counts - 1) // 2, columns] + sorted_values[counts // 2, columns]
    ) / 2
