"""Time series statistics. A series is the current yields of one curve and maturity, ordered by date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from curveledger.domain import SERIES_KEY, OBSERVATION_KEY
from curveledger.functions.yields import difference, round_estimate
from curveledger.operators.smoothing import (
    with_exponential_mean,
    with_trailing_extremes,
)
from curveledger.operators.timeline import cumulative_window
from curveledger.plans.current import series_window, current_series

LARGEST_MOVES = 10
SPIKE_PCT = 0.5
FROZEN_RUN_LENGTH = 5

# EWMA decay factor: the weight given to the previous day's variance.
VOLATILITY_DECAY = 0.94


def monthly_yield_summary(history: DataFrame) -> DataFrame:
    """Compute each month's open, close, low, high and mean yield, and the change from the previous calendar month."""
    monthly = (
        current_series(history)
        .groupBy(*SERIES_KEY, trunc("curve_date", "month").alias("month_start"))
        .agg(
            count("*").alias("quoted_dates"),
            min_by("yield_pct", "curve_date").alias("open_pct"),
            max_by("yield_pct", "curve_date").alias("close_pct"),
            F.min("yield_pct").alias("low_pct"),
            F.max("yield_pct").alias("high_pct"),
            round_estimate(avg("yield_pct")).alias("mean_pct"),
        )
    )
    by_month = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    is_consecutive = lag("month_start").over(by_month) == add_months("month_start", -1)
    change = difference("close_pct", lag("close_pct").over(by_month))
    return monthly.withColumn("close_change", when(is_consecutive, change))


def rolling_yield_statistics(history: DataFrame) -> DataFrame:
    """Return each yield with its trailing 30-day mean and standard deviation and trailing 365-day low and high."""
    last_30_days = (
        Window.partitionBy(*SERIES_KEY).orderBy("day_number").rangeBetween(-29, 0)
    )
    stats_30d = (
        current_series(history)
        .withColumn("day_number", unix_date("curve_date"))
        .select(
            *OBSERVATION_KEY,
            "yield_pct",
            count("*").over(last_30_days).alias("dates_30d"),
            round_estimate(avg("yield_pct").over(last_30_days)).alias("mean_30d"),
            round_estimate(stddev_samp("yield_pct").over(last_30_days)).alias(
                "stddev_30d"
            ),
        )
    )
    stats_365d = with_trailing_extremes(
        stats_30d, SERIES_KEY, "curve_date", "yield_pct", days=365
    )
    return stats_365d.withColumnsRenamed({"low": "low_365d", "high": "high_365d"})


def daily_moves(history: DataFrame) -> DataFrame:
    """Compute each ``yield_change`` since the series' ``previous_date``. The first date of each series is omitted."""
    moves = current_series(history).select(
        *OBSERVATION_KEY,
        lag("curve_date").over(series_window()).alias("previous_date"),
        difference("yield_pct", lag("yield_pct").over(series_window())).alias(
            "yield_change"
        ),
    )
    return moves.filter("previous_date IS NOT NULL")


def largest_daily_moves(history: DataFrame, top_n: int = LARGEST_MOVES) -> DataFrame:
    """Return the ``top_n`` daily moves by magnitude per curve and year, across all maturities."""
    magnitude = F.abs("yield_change")
    by_magnitude = Window.partitionBy("curve_id", "curve_year").orderBy(
        magnitude.desc(), "curve_date", "maturity_months"
    )
    return (
        daily_moves(history)
        .filter("yield_change != 0")
        .withColumn("curve_year", year("curve_date"))
        .withColumn("move_rank", row_number().over(by_magnitude))
        .filter(col("move_rank") <= top_n)
        .select(
            "curve_id",
            "curve_year",
            "move_rank",
            "curve_date",
            "previous_date",
            "maturity_months",
            "yield_change",
        )
    )


def suspect_quotes(
    history: DataFrame,
    spike_pct: float = SPIKE_PCT,
    frozen_run_length: int = FROZEN_RUN_LENGTH,
) -> DataFrame:
    """Find anomalous in-range yields: a 'spike' relative to both neighbours, or a 'frozen' run of identical values."""
    value = col("yield_pct")
    previous = col("previous")
    prev_diff = difference(value, previous)
    next_diff = difference(value, "following")
    is_spike = ((prev_diff >= spike_pct) & (next_diff >= spike_pct)) | (
        (prev_diff <= -spike_pct) & (next_diff <= -spike_pct)
    )
    return (
        current_series(history)
        .withColumns(
            {
                "previous": lag(value).over(series_window()),
                "following": lead(value).over(series_window()),
            }
        )
        .withColumn(
            "run", count_if(value != previous).over(cumulative_window(series_window()))
        )
        .withColumn(
            "run_length", count("*").over(Window.partitionBy(*SERIES_KEY, "run"))
        )
        .withColumn(
            "reason",
            when(col("run_length") >= frozen_run_length, "frozen").when(
                is_spike, "spike"
            ),
        )
        .filter("reason IS NOT NULL")
        .select(*OBSERVATION_KEY, "yield_pct", "reason", "run_length")
    )


def smoothed_volatility(
    history: DataFrame, decay: float = VOLATILITY_DECAY
) -> DataFrame:
    """Compute each series' daily EWMA volatility, and each move as a multiple of the previous volatility."""
    variances = with_exponential_mean(
        daily_moves(history),
        SERIES_KEY,
        "curve_date",
        col("yield_change") ** 2,
        decay,
        "variance",
    )
    return variances.select(
        *OBSERVATION_KEY, "yield_change", sqrt("variance").alias("volatility")
    ).withColumn(
        "shock", try_divide("yield_change", lag("volatility").over(series_window()))
    )
