"""Tests for models and sketches that have no SQL equivalent, using brute-force references and held-out data."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from curveledger.domain import CURVE_DATE_KEY, SERIES_KEY, OBSERVATION_KEY
from curveledger.models import state_space
from curveledger.models.logistic import LogisticModel
from curveledger.models.nowcast import dynamic_factor_nowcast
from curveledger.models.recession import recession_probability
from curveledger.models.regimes import FEATURES, curve_regimes
from curveledger.models.revision_risk import revision_risk
from curveledger.operators import clustering
from curveledger.operators.smoothing import with_exponential_mean
from curveledger.queries import curves, models, revisions
from curveledger.sources.inputs import read_table
from tests.builders import DAY, make_current_history, make_df, collect_sorted
from tests.comparison import connect


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, tables):
    return tables[request.param]


def fetch(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pandas()


def local(df):
    return df.toArrow().to_pandas()


def pivot_current_yields(data_dir):
    """Pivot current yields to one row per curve and date, with one column per maturity."""
    history = fetch(data_dir, "SELECT * FROM yield_history WHERE end_at IS NULL")
    return history.groupby(OBSERVATION_KEY)["yield_pct"].max().unstack()


def test_similar_past_curves_approximate_exact_nearest_neighbours(spark, data_dir):
    points = pivot_current_yields(data_dir)[[3, 24, 120, 360]].dropna()
    result = local(models.similar_past_curves(spark, data_dir)).sort_values(
        "match_rank"
    )
    assert len(result)
    for (curve_id, day), query_point in points.groupby("curve_id").tail(1).iterrows():
        candidates = points[
            points.index.get_level_values("curve_date") <= day - timedelta(30)
        ]
        distances = ((candidates - query_point) ** 2).sum(axis=1) ** 0.5
        nearest_distances = np.sort(distances)[:5]
        matches = result[result.curve_id == curve_id]
        match_keys = list(zip(matches.match_curve_id, matches.match_date))
        assert list(matches.match_rank) == list(
            range(1, len(nearest_distances) + 1)
        ) and len(set(match_keys)) == len(nearest_distances)
        assert np.allclose(matches.distance, [distances[key] for key in match_keys])
        assert (
            matches.distance.is_monotonic_increasing
            and (matches.distance <= 1.05 * nearest_distances + 0.005).all()
        )


def nelson_siegel_design(months, decay):
    x = months / decay
    slope = (1 - np.exp(-x)) / x
    return np.stack([np.ones_like(x), slope, slope - np.exp(-x)], axis=-1)


def test_curve_fit_rmse_is_no_worse_than_grid_search(spark, data_dir):
    quotes = pivot_current_yields(data_dir)
    quotes = quotes.loc[:, quotes.columns > 0].dropna(thresh=5)
    fits = (
        local(models.curve_factor_fit(spark, data_dir))
        .set_index(CURVE_DATE_KEY)
        .sort_index()
    )
    assert list(fits.index) == list(quotes.index) and list(fits.points) == list(
        quotes.count(axis=1)
    )
    assert fits.decay_months.between(6, 60).all()

    design = nelson_siegel_design(
        quotes.columns.to_numpy(), fits[["decay_months"]].to_numpy()
    )
    errors = (
        np.einsum("dmf,df->dm", design, fits[["level", "slope", "curvature"]]) - quotes
    )
    assert np.allclose(fits.rmse, (errors**2).mean(axis=1) ** 0.5, atol=1e-7)

    for _, group in quotes.groupby(
        [null_mask.tobytes() for null_mask in quotes.isna().to_numpy()]
    ):
        group = group.dropna(axis=1)
        designs = nelson_siegel_design(
            group.columns.to_numpy(), np.geomspace(6, 60, 500)[:, None]
        )
        residuals = (
            designs @ np.linalg.pinv(designs) @ group.T.to_numpy() - group.T.to_numpy()
        )
        assert (
            fits.rmse[group.index]
            <= np.sqrt((residuals**2).mean(axis=1).min(axis=0)) + 1e-4
        ).all()


def test_principal_components_are_eigenvectors_of_yield_change_covariance(
    spark, data_dir
):
    result = local(models.curve_principal_components(spark, data_dir)).sort_values(
        "component"
    )
    assert len(result)
    for curve_id, quotes in (
        pivot_current_yields(data_dir)[[3, 24, 60, 120, 360]]
        .dropna()
        .groupby("curve_id")
    ):
        changes = quotes.diff().dropna().round(4)
        components = result[result.curve_id == curve_id]
        assert list(components.moves) == (
            [len(changes)] * 3
            if len(changes) >= 20 and len(changes.drop_duplicates()) > 1
            else []
        )
        if len(components):
            covariance = changes.cov().to_numpy()
            loadings = np.stack(components.loadings)
            assert np.allclose(
                components.variance, np.linalg.eigvalsh(covariance)[:-4:-1]
            )
            assert np.allclose(
                components.variance_share, components.variance / covariance.trace()
            )
            assert np.allclose(
                loadings @ covariance, components[["variance"]].to_numpy() * loadings
            )
            assert np.allclose(loadings @ loadings.T, np.eye(3))
            assert np.allclose(loadings.max(axis=1), np.abs(loadings).max(axis=1))


def k_means_cost(points, rng):
    centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
    for _ in range(40):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
        )
    return distances.min(axis=1).sum()


def test_regime_clustering_cost_is_close_to_best_k_means_restart(spark, data_dir):
    regimes = local(models.curve_regimes(spark, data_dir))
    assert len(regimes) == len(pivot_current_yields(data_dir)[[3, 24, 120]].dropna())
    scaled = (regimes[FEATURES] - regimes[FEATURES].mean()) / regimes[FEATURES].std(
        ddof=0
    )
    centroids = scaled.groupby(regimes.regime).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.slope.is_monotonic_increasing
    )

    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == regimes.regime).mean() >= 0.99
    rng = np.random.default_rng(0)
    best_cost = min(k_means_cost(scaled.to_numpy(), rng) for _ in range(20))
    assert distances[range(len(regimes)), regimes.regime - 1].sum() <= 1.05 * best_cost


def test_two_distinct_feature_vectors_produce_two_stored_regimes(spark, tmp_path):
    quotes = [
        (curve_id, DAY, months, 4.0 + (months == 3) * (curve_id % 2))
        for curve_id in range(6)
        for months in (3, 24, 120)
    ]
    regimes_df = curve_regimes(make_current_history(spark, quotes), str(tmp_path))
    assert set(collect_sorted(regimes_df, "slope", "regime")) == {(-1.0, 1), (0.0, 2)}
    stored_df = spark.read.parquet(f"{tmp_path}/regimes").where("feature = 'slope'")
    assert collect_sorted(stored_df, "regime", "regime_mean") == [
        (1, pytest.approx(-1)),
        (2, pytest.approx(0)),
    ]


def test_recession_model_matches_maximum_likelihood_estimate(spark, data_dir, tmp_path):
    history_df, labels_df = (
        read_table(spark, data_dir, name)
        for name in ("yield_history", "recession_labels")
    )
    predictions = local(
        recession_probability(history_df, labels_df, str(tmp_path))
    ).merge(local(labels_df), how="left")
    assert (predictions.in_training == predictions.recession_ahead.isin([0, 1])).all()

    training = predictions[predictions.in_training]
    weights = np.zeros(2)
    design = np.column_stack([np.ones(len(training)), training.mean_spread])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (training.recession_ahead - probability)
        weights += np.linalg.solve(
            design.T * probability * (1 - probability) @ design, gradient
        )
    assert np.allclose(
        predictions.probability,
        1 / (1 + np.exp(-weights[0] - weights[1] * predictions.mean_spread)),
        0,
        1e-7,
    )
    saved_model = LogisticModel.load(spark, f"{tmp_path}/weights")
    assert np.allclose(
        [saved_model.intercept, saved_model.weights["mean_spread"]], weights
    )


def test_recession_probability_is_null_for_separable_labels(spark, tmp_path):
    history_df = make_current_history(
        spark,
        [
            (i, DAY, months, pct)
            for i in range(3)
            for months, pct in [(3, 1.0), (120, min(i, 1.0))]
        ],
    )
    labels_df = make_df(
        spark,
        "recession_labels",
        [(i, DAY.replace(day=1), int(i < 2)) for i in range(3)],
    )
    assert (
        collect_sorted(
            recession_probability(history_df, labels_df, str(tmp_path)), "probability"
        )
        == [(None,)] * 3
    )


FIRST_PUBLICATIONS_SQL = """
    WITH firsts AS (
        SELECT curve_id, curve_date, maturity_months, start_at AS first_published_at, yield_pct AS first_pct
        FROM yield_history
        QUALIFY row_number() OVER (PARTITION BY curve_id, curve_date, maturity_months ORDER BY start_at, -yield_pct) = 1
    )
    SELECT curve_id, curve_date, maturity_months, first_published_at, bool_or(
        yield_pct <> first_pct AND start_at > first_published_at AND start_at <= first_published_at + INTERVAL 14 DAY
    ) AS revised
    FROM firsts JOIN yield_history USING (curve_id, curve_date, maturity_months)
    GROUP BY ALL
    ORDER BY ALL
"""


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_revision_risk_holdout_auc_is_no_worse_than_historical_rate_baseline(
    spark, data_dir, tmp_path
):
    publications = fetch(data_dir, FIRST_PUBLICATIONS_SQL)
    is_held_out = publications.first_published_at >= models.TRAINING_CUTOFF
    scored = local(
        revision_risk(
            read_table(spark, data_dir, "yield_history"),
            models.TRAINING_CUTOFF,
            str(tmp_path),
        )
    )
    assert (
        scored.sort_values(OBSERVATION_KEY)[publications.columns].values.tolist()
        == publications[is_held_out].values.tolist()
    )
    assert scored.risk.between(0, 1).all()

    revision_rates = (
        publications[~is_held_out].groupby(SERIES_KEY).revised.mean().rename("share")
    )
    held_out = scored[
        scored.first_published_at < datetime(2025, 1, 1, tzinfo=timezone.utc)
    ].join(revision_rates, on=SERIES_KEY)
    baseline_auc = area_under_roc(
        held_out.share.fillna(publications[~is_held_out].revised.mean()),
        held_out.revised,
    )
    assert area_under_roc(held_out.risk, held_out.revised) >= baseline_auc - 0.02
    assert 0 < spark.read.parquet(f"{tmp_path}/quality").first().area_under_roc <= 1


def test_revision_risk_has_no_lookahead_bias(spark, tables, tmp_path):
    history_df = read_table(spark, tables["odd"], "yield_history")
    cutoff = datetime(2024, 12, 20, tzinfo=timezone.utc)
    as_of_df = history_df.where(col("start_at") <= cutoff).withColumn(
        "end_at", lit(None).cast("timestamp")
    )
    as_of_scores, full_scores = (
        local(revision_risk(df, models.TRAINING_CUTOFF, str(tmp_path)))
        for df in (as_of_df, history_df)
    )
    joined = as_of_scores.merge(full_scores, on=OBSERVATION_KEY)
    assert len(joined) == len(as_of_scores) > 0
    assert np.allclose(joined.risk_x, joined.risk_y, 0, 1e-9)


def test_nowcast_recovers_held_out_quotes_within_prediction_intervals(
    spark, tables, tmp_path
):
    history_df, holidays_df = (
        read_table(spark, tables["sample"], name)
        for name in ("yield_history", "market_holidays")
    )
    training_df = history_df.where(
        (pmod(xxhash64(*OBSERVATION_KEY), lit(10)) > 0)
        & (col("curve_date") < date(2024, 12, 1))
    )
    estimates = (
        local(dynamic_factor_nowcast(training_df, holidays_df, str(tmp_path)))
        .set_index(OBSERVATION_KEY)
        .sort_index()
    )
    assert estimates.index.is_unique
    estimates["actual"] = pivot_current_yields(tables["sample"]).stack()
    estimates["carried"] = estimates.groupby(SERIES_KEY).quoted_pct.ffill()

    for kind, max_error_ratio in [("missing", 0.8), ("forecast", 1.1)]:
        held_out = estimates[estimates.kind == kind].dropna(
            subset=["actual", "carried"]
        )
        mae, naive_mae = (
            (held_out[column] - held_out.actual).abs().mean()
            for column in ("estimate_pct", "carried")
        )
        assert len(held_out) > 1000 and mae < max_error_ratio * naive_mae
        assert (
            0.8
            < held_out.actual.between(held_out.lower_pct, held_out.upper_pct).mean()
            < 0.98
        )


def test_nowcast_preserves_all_quotes_for_edge_case_curves(spark, tables):
    estimates = local(models.dynamic_factor_nowcast(spark, tables["odd"]))
    assert (
        (estimates.lower_pct < estimates.estimate_pct)
        & (estimates.estimate_pct < estimates.upper_pct)
    ).all()
    input_quotes = pivot_current_yields(tables["odd"])
    output_quotes = (
        estimates[estimates.kind == "quoted"].set_index(OBSERVATION_KEY).quoted_pct
    )
    assert (
        output_quotes.index.is_unique
        and output_quotes.to_dict()
        == input_quotes.loc[:, input_quotes.columns > 0].stack().to_dict()
    )


def test_nowcast_fills_multi_year_curve_gap_and_single_maturity_gap(spark, tmp_path):
    days = pd.bdate_range("2019-10-01", "2024-06-28").date
    rng = np.random.default_rng(0)
    level_by_day = dict(zip(days, 3 + rng.normal(0, 0.03, len(days)).cumsum()))
    gaps = {
        (1, months): (date(2020, 3, 1), date(2023, 6, 1))
        for months in (3.0, 24.0, 120.0, 360.0)
    }
    gaps |= {(2, months): (date.max, date.max) for months in (3.0, 24.0, 120.0)}
    gaps[2, 360.0] = date(2020, 9, 1), date(2022, 5, 1)
    quotes = [
        (curve_id, day, months, round(level_by_day[day] + months / 360, 2))
        for (curve_id, months), (gap_start, gap_end) in gaps.items()
        for day in days
        if not gap_start <= day <= gap_end
    ]
    holidays_df = make_df(spark, "market_holidays", [])
    estimates = local(
        dynamic_factor_nowcast(
            make_current_history(spark, quotes),
            holidays_df,
            str(tmp_path),
            forecast_days=0,
        )
    )
    assert sorted(map(tuple, estimates[OBSERVATION_KEY].values)) == sorted(
        (curve_id, day, months) for curve_id, months in gaps for day in days
    )
    imputed = estimates[(estimates.curve_id == 2) & (estimates.kind == "missing")]
    assert (
        imputed.estimate_pct - imputed.curve_date.map(level_by_day) - 1
    ).abs().max() < 0.05
    interval_widths = (
        (estimates.upper_pct - estimates.lower_pct)
        .groupby([estimates.curve_id, estimates.kind])
        .mean()
    )
    assert interval_widths[1, "missing"] > 5 * interval_widths[1, "quoted"]


def test_model_fitting_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(state_space, "_MAX_ROUNDS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        state_space.fit_factor_model(
            np.random.default_rng(0).random((50, 3)), np.ones((3, 1)), np.zeros((50, 3))
        )
    monkeypatch.setattr(clustering, "_MAX_PASSES", 1)
    monkeypatch.setattr(clustering, "_SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.fit_centres(make_df(spark, "x double", [(0.0,), (1.0,)]), ["x"], 2)


@pytest.mark.parametrize("decay", [0.94, 1e-30])
def test_exponential_mean_matches_pandas_ewm_on_long_series(spark, decay):
    values = np.random.default_rng(0).random(8_000 if decay > 0.5 else 50)
    df = make_df(
        spark,
        "key int, step int, value double",
        [(1, *row) for row in enumerate(values)],
    )
    means = local(
        with_exponential_mean(df, ["key"], "step", col("value"), decay, "mean")
    ).sort_values("step")
    assert np.allclose(
        means["mean"],
        pd.Series(values).ewm(alpha=1 - decay, adjust=False).mean(),
        rtol=1e-10,
    )


def test_approx_yield_quantiles_are_within_rank_tolerance(spark, data_dir):
    observations = fetch(
        data_dir,
        "SELECT *, year(curve_date) AS year FROM yield_observations WHERE isfinite(yield_pct)",
    )
    groups = observations.groupby(["maturity_months", "year"]).yield_pct
    result = collect_sorted(revisions.approx_yield_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, size) for key, size in groups.size().items()
    ]
    for months, year, size, *quantiles in result:
        values = groups.get_group((months, year))
        for probability, quantile in zip([0.01, 0.25, 0.5, 0.75, 0.99], quantiles):
            assert (values == quantile).any()
            assert (values < quantile).sum() <= (probability + 0.002) * size + 1
            assert (values <= quantile).sum() >= (probability - 0.002) * size - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    observations = fetch(
        data_dir, "SELECT *, ingested_at::DATE AS day FROM yield_observations"
    ).dropna(subset=OBSERVATION_KEY)
    result = collect_sorted(revisions.approx_reload_redundancy(spark, data_dir))
    assert [row[0] for row in result] == sorted(set(observations.day))
    for day, daily_count, cumulative_count, *estimates in result:
        windows = [
            observations[observations.day.between(start, day)]
            for start in (day, day - timedelta(6), date.min)
        ]
        assert (daily_count, cumulative_count) == (len(windows[0]), len(windows[2]))
        assert estimates == pytest.approx(
            [len(window.drop_duplicates(OBSERVATION_KEY)) for window in windows],
            rel=0.03,
            abs=1,
        )


def test_approx_spread_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    result = local(curves.approx_spread_percentile(spark, data_dir)).sort_values(
        "spread_10y_2y"
    )
    assert len(result) == len(pivot_current_yields(data_dir)[[24, 120]].dropna())
    assert np.allclose(
        result.percentile, result.spread_10y_2y.rank(method="max", pct=True), 0, 0.004
    )
    assert (
        result.percentile.is_monotonic_increasing
        and (result.groupby("spread_10y_2y").percentile.nunique() == 1).all()
    )
