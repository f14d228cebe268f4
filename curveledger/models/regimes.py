"""Cluster all curve days into regimes by level, slope and curvature."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from curveledger.domain import CURVE_DATE_KEY
from curveledger.functions.yields import DIFFERENCE_DECIMALS, difference
from curveledger.operators.clustering import fit_centres, nearest_centre
from curveledger.plans.current import complete_days
from curveledger.session import materialize
from curveledger.sources.tables import overwrite_table

FEATURES = ["level", "slope", "curvature"]
REGIMES = 4

_SCALED = [f"scaled_{name}" for name in FEATURES]


def curve_regimes(
    history: DataFrame, model_folder: str, num_regimes: int = REGIMES
) -> DataFrame:
    """Assign each curve day to a regime. Regimes are numbered by ascending mean slope.

    Writes ``regimes`` to ``model_folder``, with the mean, centre and scaling parameters for each regime and feature.
    """
    yield_3m = col("y_3m")
    yield_2y = col("y_2y")
    yield_10y = col("y_10y")
    features_df = complete_days(history, ["y_3m", "y_2y", "y_10y"]).select(
        *CURVE_DATE_KEY,
        F.round(yield_10y, DIFFERENCE_DECIMALS).alias("level"),
        difference(yield_10y, yield_3m).alias("slope"),
        difference(2 * yield_2y - yield_3m, yield_10y).alias("curvature"),
    )
    features_df = materialize(features_df, "regime-features")
    means, stddevs = features_df.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if None in means:
        return features_df.withColumn("regime", lit(None).cast("int"))

    scaled_df = features_df.withColumns(
        {
            scaled_name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for scaled_name, name, mean, stddev in zip(
                _SCALED, FEATURES, means, stddevs
            )
        }
    )
    centres, cluster_means = fit_centres(scaled_df, _SCALED, num_regimes)
    regime_ids = (
        cluster_means[:, FEATURES.index("slope")].argsort(kind="stable").argsort() + 1
    )
    model = {
        "regime": np.repeat(regime_ids, len(FEATURES)),
        "feature": FEATURES * len(regime_ids),
        "regime_mean": (cluster_means * stddevs + means).ravel(),
        "scaled_centre": centres.ravel(),
        "feature_mean": means * len(regime_ids),
        "feature_deviation": stddevs * len(regime_ids),
    }
    overwrite_table(
        history.sparkSession.createDataFrame(pa.table(model)), f"{model_folder}/regimes"
    )
    regime = lit(regime_ids.tolist())[nearest_centre(_SCALED, centres)["index"]]
    return scaled_df.select(*features_df.columns, regime.alias("regime"))
