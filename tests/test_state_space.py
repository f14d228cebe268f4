"""Tests that the smoother computes the exact factor posterior without a per-day Python loop."""

from unittest.mock import patch

import numpy as np
import pytest

from curveledger.models import state_space


def make_model_inputs(days):
    rng = np.random.default_rng(days)
    values = np.where(rng.random((days, 4)) < 0.3, np.nan, rng.normal(size=(days, 4)))
    persistence = np.array([1.0, 0.9, 0.0])
    shocks = np.eye(3) * 0.02 + 0.01
    params = state_space._Parameters(
        np.zeros(4), np.full(4, 0.1), persistence, shocks, 1.0 * ~np.isnan(values)
    )
    return (
        values,
        rng.normal(size=(4, 3)),
        np.zeros((days, 4)),
        rng.integers(1, 4, days),
        params,
    )


@pytest.mark.parametrize("days", [1, 2, 3, 8, 13, 22])
def test_smoothing_equals_conditioning_the_joint_distribution(days):
    values, loadings, _, gaps, params = inputs = make_model_inputs(days)
    prior = np.zeros((days, days, 3, 3))
    phi = np.diag(params.persistence)
    prior[0, 0] = np.eye(3)
    for day in range(1, days):
        prior[day, day], prior[day, :day] = (
            prior[day - 1, day - 1],
            prior[day - 1, :day],
        )
        for _ in range(gaps[day - 1]):
            prior[day, day], prior[day, :day] = (
                phi @ prior[day, day] @ phi + params.shocks,
                phi @ prior[day, :day],
            )
        prior[:day, day] = prior[day, :day].mT
    prior = prior.swapaxes(1, 2).reshape(3 * days, -1)
    observed = ~np.isnan(values.ravel())
    design = np.kron(np.eye(days), loadings)[observed]
    gain = (
        prior
        @ design.T
        @ np.linalg.inv(design @ prior @ design.T + 0.1 * np.eye(observed.sum()))
    )
    posterior = (prior - gain @ design @ prior).reshape(days, 3, days, 3).swapaxes(1, 2)
    day_idx = np.arange(days)

    means, covariances, lagged = state_space._smooth(*inputs)
    np.testing.assert_allclose(
        means.ravel(), gain @ values.ravel()[observed], atol=1e-10
    )
    np.testing.assert_allclose(covariances, posterior[day_idx, day_idx], atol=1e-10)
    np.testing.assert_allclose(
        lagged[:-1], posterior[day_idx[:-1], day_idx[1:]], atol=1e-10
    )


def test_smoothing_long_series_uses_few_linalg_calls():
    with patch("numpy.linalg.inv", wraps=np.linalg.inv) as inv:
        with patch("numpy.linalg.solve", wraps=np.linalg.solve) as solve:
            state_space._smooth(*make_model_inputs(4000))
    assert inv.call_count + solve.call_count < 20


def test_covariances_stay_symmetric_with_rounding_errors_in_shocks():
    values, loadings, extra, gaps, params = make_model_inputs(60)
    perturbed = params._replace(
        persistence=np.ones(3),
        shocks=params.shocks / 100 + np.triu(np.full((3, 3), 1e-11)),
    )
    _, covariances, _ = state_space._smooth(
        values, loadings / 100, extra, gaps, perturbed
    )
    assert np.abs(covariances - covariances.mT).max() < 1e-8
