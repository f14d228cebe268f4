"""Queries that fit models to the yield history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from curveledger.models import (
    analogues,
    components,
    forecast,
    nelson_siegel,
    nowcast,
    recession,
    regimes,
)
from curveledger.models import revision_risk as risk
from curveledger.session import scratch_folder
from curveledger.sources.inputs import read_table

TRAINING_CUTOFF = datetime(2024, 12, 1, tzinfo=timezone.utc)


def similar_past_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest historical neighbours of each curve's latest shape.

    Returns up to five rows per curve, ranked by distance over the four key yields. Matches can come from any curve
    and must be at least 30 days older.
    """
    return analogues.similar_past_curves(read_table(spark, data_dir, "yield_history"))


def curve_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Nelson-Siegel level, slope, curvature and decay parameters to each daily curve.

    Returns one row per curve and date with at least five quotes. ``rmse`` measures the fit error against the quotes.
    """
    return nelson_siegel.curve_factor_fit(read_table(spark, data_dir, "yield_history"))


def curve_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of each curve's daily yield changes.

    Returns three rows per curve with enough data, each with its loadings and explained variance ratio.
    """
    return components.curve_principal_components(
        read_table(spark, data_dir, "yield_history")
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-step-ahead forecast of the 10-year yield against a no-change baseline.

    Returns one row per curve and date with enough history. Each forecast uses only the first published values of
    earlier dates.
    """
    return forecast.walk_forward_forecast(read_table(spark, data_dir, "yield_history"))


def curve_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all daily curves into four regimes by level, slope and curvature.

    Returns one row per curve and date. Regimes are numbered starting from the most inverted.
    """
    return regimes.curve_regimes(
        read_table(spark, data_dir, "yield_history"),
        scratch_folder(spark, "regime-model"),
    )


def recession_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a recession twelve months ahead for each curve and month.

    A single logistic regression on the 10-year minus 3-month spread is fitted to all labelled months and saved.
    """
    history = read_table(spark, data_dir, "yield_history")
    labels = read_table(spark, data_dir, "recession_labels")
    return recession.recession_probability(
        history, labels, scratch_folder(spark, "recession-model")
    )


def revision_risk(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each newly published yield is revised within two weeks.

    Returns one row per key first published since ``split_at``. The model is trained only on data known before then.
    """
    history = read_table(spark, data_dir, "yield_history")
    return risk.revision_risk(
        history, split_at, scratch_folder(spark, "revision-model")
    )


def dynamic_factor_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each curve's missing and future yields, with 90 percent prediction intervals.

    Returns one row per curve, business day and maturity, up to ten business days ahead. ``kind`` indicates whether
    the yield is quoted, missing or forecast.
    """
    history = read_table(spark, data_dir, "yield_history")
    holidays = read_table(spark, data_dir, "market_holidays")
    return nowcast.dynamic_factor_nowcast(
        history, holidays, scratch_folder(spark, "factor-models")
    )
