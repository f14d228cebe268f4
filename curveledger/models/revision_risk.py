"""Predict which newly published yields are likely to be revised soon, so that users can treat them as provisional.

A logistic model scores each quote on its maturity, publication lag, and how far its move deviates from the mean move
of the quotes published with it. The log-odds are then adjusted for the revision history of its curve and series.
"""

import math
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lag,
    least,
    lit,
    log,
    log1p,
    struct,
    unix_seconds,
    when,
)

from curveledger.domain import (
    BENCHMARK_MONTHS,
    CURVE_DATE_KEY,
    SERIES_KEY,
    OBSERVATION_KEY,
)
from curveledger.functions.instants import (
    hours_between,
    instant,
    seconds_between,
    utc_midnight,
)
from curveledger.models.logistic import LogisticModel, probability
from curveledger.operators.skew import HotKeys
from curveledger.operators.timeline import Running, Timeline
from curveledger.session import materialize, use_small_tasks
from curveledger.sources.tables import overwrite_table

HORIZON = timedelta(days=14)

_FEATURES = ["log_months", "is_long", "log_lag", "has_move", "surprise", "is_wild"]

# A move (yield change) is computed only if the series' previously published quote is at most this many days older.
_MOVE_DAYS = 7

# In percentage points: surprises are capped at the first threshold and flagged as extreme above the second.
_SURPRISE_CAP_PCT = 0.12
_EXTREME_MOVE_PCT = 0.3

# Shrinkage priors: a curve's or series' own history gets half the weight at this many expected revisions.
_CURVE_PRIOR = 4.0
_SERIES_PRIOR = 8.0


def revision_risk(
    history: DataFrame,
    split_at: datetime,
    model_folder: str,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Train on data known before ``split_at`` and predict a ``risk`` for every observation first published since.

    Writes the ``weights``, ``curve_shifts``, ``series_shifts`` and holdout ``quality`` tables to ``model_folder``.
    """
    hot_keys = HotKeys.find(CURVE_DATE_KEY, history)
    features_df = materialize(
        _with_features(
            hot_keys.deal(_label_revisions(history, horizon, hot_keys), "curve_id")
        ),
        "revision-features",
    )
    with use_small_tasks(history.sparkSession):
        return _train_and_score(features_df, split_at, model_folder, horizon)


def _train_and_score(
    features_df: DataFrame, split_at: datetime, model_folder: str, horizon: timedelta
) -> DataFrame:
    published_at = col("first_published_at")

    # Avoid label leakage: a label is known at the split only if its whole horizon lies before it.
    training_df = features_df.filter(published_at < instant(split_at - horizon))
    model = _fit(training_df)
    model.save(features_df.sparkSession, f"{model_folder}/weights")
    curve_shifts, series_shifts = _write_risk_adjustments(
        training_df, model, model_folder
    )

    shift = coalesce("series_shift", "curve_shift", lit(0.0))
    scored_df = (
        features_df.filter(published_at >= instant(split_at))
        .join(series_shifts, SERIES_KEY, "left")
        .join(curve_shifts, "curve_id", "left")
        .select(
            *OBSERVATION_KEY,
            published_at,
            "revised",
            probability(model.log_odds() + shift).alias("risk"),
        )
    )
    scored_df = materialize(scored_df, "revision-risks")
    overwrite_table(_evaluate_auc(scored_df, horizon), f"{model_folder}/quality")
    return scored_df


def _label_revisions(
    history: DataFrame, horizon: timedelta, hot_keys: HotKeys
) -> DataFrame:
    """Return each observation's first publication, labelled with whether it was revised within the horizon."""
    # The highest yield wins ties at the first timestamp, so negate the yields to sort it first.
    versions_df = history.select(
        *OBSERVATION_KEY, "start_at", (-col("yield_pct")).alias("negated")
    )
    first_version = Running.min(struct("start_at", "negated"))
    with_first_version_df = Timeline(OBSERVATION_KEY, "start_at", ["negated"]).apply(
        versions_df,
        lambda df, timeline: timeline.running(
            timeline.with_copies(df), first=first_version
        ),
        hot_keys,
    )
    delay = seconds_between("first.start_at", "start_at")
    is_revision = (
        expr("negated != first.negated")
        & (delay > 0)
        & (delay <= horizon.total_seconds())
    )
    return with_first_version_df.groupBy(*OBSERVATION_KEY).agg(
        F.min("start_at").alias("first_published_at"),
        (-F.min("first.negated")).alias("yield_pct"),
        bool_or(is_revision).alias("revised"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add point-in-time features. Series are ordered by publication time rather than curve date to avoid look-ahead."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "first_published_at", "curve_date"
    )
    publication_window = Window.partitionBy(*CURVE_DATE_KEY, "first_published_at")
    is_recent = datediff("curve_date", lag("curve_date").over(series_window)).between(
        1, _MOVE_DAYS
    )
    move_deviation = coalesce(F.abs(col("move") - col("common_move")), lit(0.0))
    features = [
        log1p(F.abs("maturity_months")),
        col("maturity_months") >= BENCHMARK_MONTHS["y_10y"],
        log1p(F.abs(hours_between(utc_midnight("curve_date"), "first_published_at"))),
        col("move").isNotNull(),
        least(move_deviation, lit(_SURPRISE_CAP_PCT)),
        move_deviation > _EXTREME_MOVE_PCT,
    ]
    return (
        df.withColumn(
            "move",
            when(is_recent, col("yield_pct") - lag("yield_pct").over(series_window)),
        )
        .withColumn("common_move", avg("move").over(publication_window))
        .select(
            *df.columns,
            *[
                feature.cast("double").alias(name)
                for name, feature in zip(_FEATURES, features)
            ],
        )
    )


def _fit(training_df: DataFrame) -> LogisticModel:
    total_count, revised_count = training_df.agg(
        count("*"), count_if("revised")
    ).first()
    if revised_count in (0, total_count):
        return LogisticModel.constant((revised_count + 1) / (total_count + 2))
    return LogisticModel.fit(
        training_df, _FEATURES, "revised", penalty=1 / total_count, tolerance=1e-4
    )


def _write_risk_adjustments(
    training_df: DataFrame, model: LogisticModel, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write log ratios of observed to expected revisions, shrinking curves towards the model and series towards their curve."""

    def smoothed_log_ratio(observed: Column, expected: Column, prior: float) -> Column:
        return log((observed + prior) / (expected + prior))

    counts_df = training_df.groupBy(*SERIES_KEY).agg(
        count_if("revised").alias("seen"),
        F.sum(probability(model.log_odds())).alias("expected"),
    )
    curve_shift = smoothed_log_ratio(
        F.sum("seen"), F.sum("expected"), _CURVE_PRIOR
    ).alias("curve_shift")
    curve_shifts = overwrite_table(
        counts_df.groupBy("curve_id").agg(curve_shift), f"{folder}/curve_shifts"
    )
    residual_shift = smoothed_log_ratio(
        col("seen"), col("expected") * exp("curve_shift"), _SERIES_PRIOR
    )
    series_shifts = counts_df.join(curve_shifts, "curve_id").select(
        *SERIES_KEY, (col("curve_shift") + residual_shift).alias("series_shift")
    )
    return curve_shifts, overwrite_table(series_shifts, f"{folder}/series_shifts")


def _evaluate_auc(scored_df: DataFrame, horizon: timedelta) -> DataFrame:
    """Compute ROC AUC on the scored observations that are old enough for their labels to be known."""
    published_seconds = unix_seconds("first_published_at")
    latest_seconds = scored_df.agg(F.max(published_seconds)).first()[0] or 0
    holdout_df = scored_df.filter(
        published_seconds <= latest_seconds - horizon.total_seconds()
    )
    total_count, revised_count = holdout_df.agg(count("*"), count_if("revised")).first()
    auc = math.nan
    if 0 < revised_count < total_count:
        labelled_df = holdout_df.withColumn("label", col("revised").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled_df
        )
    metrics = {
        "held_out_values": [total_count],
        "revised_values": [revised_count],
        "area_under_roc": [auc],
    }
    return scored_df.sparkSession.createDataFrame(pa.table(metrics))
