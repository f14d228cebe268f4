"""One-step-ahead forecast of the 10-year yield, backtested without look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lag, regr_avgy, regr_slope

from curveledger.domain import CURVE_DATE_KEY
from curveledger.functions.yields import round_estimate, is_benchmark
from curveledger.operators.timeline import before
from curveledger.plans.current import curve_window
from curveledger.plans.revisions import first_publications

MIN_TRAINING_PAIRS = 20


def walk_forward_forecast(
    history: DataFrame, min_pairs: int = MIN_TRAINING_PAIRS
) -> DataFrame:
    """Return each first-published 10-year yield with a naive forecast and an AR(1) forecast fitted on earlier data.

    Daily refitting takes a single pass, because the regression's moments are running aggregates.
    """
    training_window = before(curve_window())
    lagged = col("naive_pct")
    actual = col("actual_pct")
    slope = regr_slope(actual, lagged).over(training_window)
    forecast = regr_avgy(actual, lagged).over(training_window) + slope * (
        lagged - avg(lagged).over(training_window)
    )
    return (
        first_publications(history.filter(is_benchmark(["y_10y"])))
        .withColumns(
            {
                "actual_pct": col("yield_pct"),
                "naive_pct": lag("yield_pct").over(curve_window()),
            }
        )
        .select(
            *CURVE_DATE_KEY,
            count(lagged).over(training_window).alias("training_pairs"),
            lagged,
            round_estimate(coalesce(forecast, lagged)).alias("forecast_pct"),
            actual,
        )
        .filter(col("training_pairs") >= min_pairs)
    )
