"""Impute and forecast yields with prediction intervals, using a dynamic factor model (Diebold, Rudebusch and Aruoba).

A yield is modelled as a per-maturity offset, plus time-varying level, slope and curvature factors, plus noise. Each
curve is fitted over its full history, so estimates within a gap of any length use observations from both sides.
Each curve is first aggregated to one row per date, so the number of dates bounds the rows its task holds in memory.
"""

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    nanvl,
    posexplode,
    sqrt,
    struct,
    unix_date,
    when,
)

from curveledger.domain import CURVE_DATE_KEY, OBSERVATION_KEY
from curveledger.functions.yields import round_estimate
from curveledger.models.nelson_siegel import loadings
from curveledger.models.state_space import fit_factor_model
from curveledger.operators.skew import HotKeys
from curveledger.session import spread
from curveledger.sources.tables import overwrite_table

FORECAST_BUSINESS_DAYS = 10
CONFIDENCE = 0.9

_DECAY_MONTHS = 24.0

# A curve's latest quotes may still be revised, so their noise variance is inflated by the size of past revisions.
_PROVISIONAL_DAYS = 14

_QUOTE = ["maturity_months", "yield_pct", "revision"]

_MODEL_SCHEMA = """
    curve_id bigint,
    persistence array<double>,
    shock_covariance array<double>,
    maturities array<struct<
        maturity_months: double, usual_pct: double, noise_variance: double, loadings: array<double>
    >>,
    days array<struct<
        curve_date: date, is_future: boolean, factors: array<double>, covariance: array<double>, quotes: array<double>
    >>
"""


def dynamic_factor_nowcast(
    history: DataFrame,
    holidays: DataFrame,
    model_folder: str,
    forecast_days: int = FORECAST_BUSINESS_DAYS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate a yield and prediction interval per curve, maturity and business day, through the forecast horizon.

    ``kind`` is 'quoted', 'missing' or 'forecast'. The fitted models are saved to ``factor_models`` in ``model_folder``.
    """
    models = overwrite_table(
        fit_models(history, holidays, forecast_days), f"{model_folder}/factor_models"
    )
    return estimate_yields(models, confidence)


def fit_models(
    history: DataFrame, holidays: DataFrame, forecast_days: int = FORECAST_BUSINESS_DAYS
) -> DataFrame:
    """Return one fitted model row per curve, with its factor dynamics, per-maturity noise and daily factors."""
    # Safe to collect to the driver: there is at most one distinct holiday per calendar day.
    holiday_dates = np.array(
        holidays.agg(collect_set("holiday_date")).first()[0], dtype="datetime64[D]"
    )
    versions = history.where("maturity_months > 0")
    curve_days = HotKeys.find(CURVE_DATE_KEY, versions).grouped(
        _group_quotes_by_day, versions
    )

    def fit_group(daily_quotes: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_curve(daily_quotes.sort_values("day"), holiday_dates, forecast_days)]
        )

    return (
        spread(curve_days, "curve_id")
        .groupBy("curve_id")
        .applyInPandas(fit_group, _MODEL_SCHEMA)
    )


def _group_quotes_by_day(versions: DataFrame) -> DataFrame:
    """Aggregate to one row per curve and date, with arrays of maturities, current yields and revision sizes."""
    observations = versions.groupBy(*OBSERVATION_KEY).agg(
        F.max(when(col("end_at").isNull(), col("yield_pct"))).alias("yield_pct"),
        (F.max("yield_pct") - F.min("yield_pct")).alias("revision"),
    )
    return (
        observations.where("yield_pct IS NOT NULL")
        .groupBy(*CURVE_DATE_KEY)
        .agg(collect_list(struct(*_QUOTE)).alias("quotes"))
        .select(
            "curve_id",
            unix_date("curve_date").alias("day"),
            *[f"quotes.{name}" for name in _QUOTE],
        )
    )


def _fit_curve(
    daily_quotes: pd.DataFrame, holiday_dates: np.ndarray, forecast_days: int
) -> dict:
    """Fit one curve's model, from its first quote to ``forecast_days`` business days after its last."""
    quote_dates = daily_quotes["day"].to_numpy().astype("datetime64[D]")
    date_range = np.arange(
        quote_dates[0],
        np.busday_offset(
            quote_dates[-1], forecast_days, roll="backward", holidays=holiday_dates
        )
        + 1,
    )
    time_steps = np.union1d(
        date_range[np.is_busday(date_range, holidays=holiday_dates)], quote_dates
    )

    months, column_indices = np.unique(
        np.concatenate(daily_quotes["maturity_months"].tolist()), return_inverse=True
    )
    row_indices = np.repeat(
        time_steps.searchsorted(quote_dates), daily_quotes["yield_pct"].map(len)
    )
    yields = np.full((len(time_steps), len(months)), np.nan)
    yields[row_indices, column_indices] = np.concatenate(
        daily_quotes["yield_pct"].tolist()
    )
    revision_variance = np.bincount(
        column_indices, np.concatenate(daily_quotes["revision"].tolist()) ** 2
    ) / np.bincount(column_indices)
    is_provisional = time_steps > quote_dates[-1] - _PROVISIONAL_DAYS

    factor_loadings = loadings(months, _DECAY_MONTHS)
    model = fit_factor_model(
        yields, factor_loadings, np.outer(is_provisional, revision_variance)
    )
    daily_series = (
        time_steps,
        time_steps > quote_dates[-1],
        model.factors,
        model.covariances.reshape(len(time_steps), -1),
        yields,
    )
    return {
        "curve_id": daily_quotes["curve_id"].iloc[0],
        "persistence": model.persistence,
        "shock_covariance": model.shock_covariance.ravel(),
        "maturities": list(
            zip(months, model.offsets, model.noise_variances, factor_loadings.tolist())
        ),
        "days": list(zip(*[series.tolist() for series in daily_series])),
    }


def estimate_yields(models: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Compute yield estimates and prediction intervals from fitted models, alongside any observed quotes."""
    factor_loadings = col("maturity.loadings")
    factor_indices = range(3)
    estimate = col("maturity.usual_pct") + sum(
        factor_loadings[i] * col("factors")[i] for i in factor_indices
    )
    factor_variance = sum(
        factor_loadings[i] * factor_loadings[j] * col("covariance")[3 * i + j]
        for i in factor_indices
        for j in factor_indices
    )
    margin = NormalDist().inv_cdf(0.5 + confidence / 2) * sqrt(
        factor_variance + col("maturity.noise_variance")
    )
    quote = nanvl(get("quotes", "column"), lit(None))
    return (
        models.select("curve_id", "maturities", inline("days"))
        .select("*", posexplode("maturities").alias("column", "maturity"))
        .select(
            *CURVE_DATE_KEY,
            "maturity.maturity_months",
            when(quote.isNotNull(), "quoted")
            .when(col("is_future"), "forecast")
            .otherwise("missing")
            .alias("kind"),
            quote.alias("quoted_pct"),
            round_estimate(estimate).alias("estimate_pct"),
            round_estimate(estimate - margin).alias("lower_pct"),
            round_estimate(estimate + margin).alias("upper_pct"),
        )
    )
