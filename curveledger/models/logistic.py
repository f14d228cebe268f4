"""Logistic regression, fitted by Spark ML and scored as a plain column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from curveledger.sources.tables import overwrite_table

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        penalty: float = 0.0,
        tolerance: float = 1e-14,
    ) -> "LogisticModel":
        """Fit by maximum likelihood with an L2 (ridge) ``penalty``. Both classes must be present."""
        training_df = df.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col(label_col).cast("double"),
        )
        model = LogisticRegression(
            labelCol=label_col, regParam=penalty, tol=tolerance, maxIter=500
        ).fit(training_df)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def constant(cls, probability: float) -> "LogisticModel":
        """Create an intercept-only model that predicts ``probability`` for every row."""
        return cls(math.log(probability / (1 - probability)), {})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        weights = dict(spark.read.parquet(path).collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per term."""
        terms = {
            "term": [_INTERCEPT, *self.weights],
            "weight": [self.intercept, *self.weights.values()],
        }
        overwrite_table(spark.createDataFrame(pa.table(terms)), path)

    def log_odds(self) -> Column:
        """Return the log odds of label 1 for each row."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
