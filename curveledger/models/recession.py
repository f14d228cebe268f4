"""Recession probability twelve months ahead, from the 10-year minus 3-month spread (following Estrella and Mishkin)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, trunc, when

from curveledger.functions.yields import round_estimate
from curveledger.models.logistic import LogisticModel, probability
from curveledger.plans.current import complete_days
from curveledger.plans.inversions import CURVE_MONTH, filter_known_labels
from curveledger.session import materialize


def recession_probability(
    history: DataFrame, recession_labels: DataFrame, model_folder: str
) -> DataFrame:
    """Fit one model to the labelled months of all curves, save its ``weights``, and score every curve month.

    If the spread perfectly separates the labels, no finite fit exists: nothing is saved and every probability is null.
    """
    monthly_df = (
        complete_days(history, ["y_3m", "y_10y"])
        .groupBy("curve_id", trunc("curve_date", "month").alias("month_start"))
        .agg(round_estimate(avg(col("y_10y") - col("y_3m"))).alias("mean_spread"))
        .join(filter_known_labels(recession_labels), CURVE_MONTH, "left")
        .withColumn("in_training", col("recession_ahead").isNotNull())
    )
    monthly_df = materialize(monthly_df, "curve-months")
    training_df = monthly_df.filter("in_training")

    predicted_probability = lit(None).cast("double")
    if _classes_overlap(training_df):
        model = LogisticModel.fit(training_df, ["mean_spread"], "recession_ahead")
        model.save(history.sparkSession, f"{model_folder}/weights")
        predicted_probability = probability(model.log_odds())
    return monthly_df.select(
        *CURVE_MONTH,
        "mean_spread",
        "in_training",
        predicted_probability.alias("probability"),
    )


def _classes_overlap(training_df: DataFrame) -> bool:
    expansion, recession = (
        when(col("recession_ahead") == label, col("mean_spread")) for label in (0, 1)
    )
    return bool(
        training_df.agg(
            (F.max(expansion) > F.min(recession))
            & (F.max(recession) > F.min(expansion))
        ).first()[0]
    )
