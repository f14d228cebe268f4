"""Lookup, comparison, interpolation and bootstrapping of full yield curves (all maturities for a date)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from curveledger.domain import CURVE_DATE_KEY, OBSERVATION_KEY
from curveledger.functions.yields import difference, round_estimate, interpolate
from curveledger.operators.timeline import cumulative_window
from curveledger.operators.versions import open_versions
from curveledger.plans.current import current_yields

# Minimum number of calendar days between a curve's latest date and its comparison date.
COMPARISON_DAYS = 30

STANDARD_GRID_MONTHS = (1, 3, 6, 9, 12, 24, 36, 48, 60, 84, 120, 180, 240, 360)

COUPON_MONTHS = 6
LONGEST_BOND_MONTHS = 600

# Converts a rate per coupon period to an annual percentage.
_ANNUAL_PERCENT = 100 * 12 / COUPON_MONTHS


def comparison_dates(
    current: DataFrame, days_apart: int = COMPARISON_DAYS
) -> DataFrame:
    """Return each curve's ``latest_date`` and latest ``comparison_date`` at least ``days_apart`` earlier, if any."""
    curve_dates = current.select(*CURVE_DATE_KEY).distinct()
    is_old_enough = datediff("latest_date", "curve_date") >= days_apart
    return (
        curve_dates.withColumn(
            "latest_date", F.max("curve_date").over(Window.partitionBy("curve_id"))
        )
        .groupBy("curve_id", "latest_date")
        .agg(F.max(when(is_old_enough, col("curve_date"))).alias("comparison_date"))
    )


def curve_comparison(
    current: DataFrame, days_apart: int = COMPARISON_DAYS
) -> DataFrame:
    """Compare each curve's latest yields with those on its comparison date. Missing maturities are not filled."""
    return compare_curves_on_dates(current, comparison_dates(current, days_apart))


def compare_curves_on_dates(current: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute ``curve_comparison`` from precomputed ``comparison_dates``."""
    target_dates = dates.withColumn(
        "curve_date", explode(array("latest_date", "comparison_date"))
    )

    def yield_on(date_col: str) -> Column:
        return F.max(when(col("curve_date") == col(date_col), col("yield_pct")))

    return (
        current.join(target_dates, CURVE_DATE_KEY)
        .groupBy("curve_id", "maturity_months", "latest_date", "comparison_date")
        .agg(
            yield_on("latest_date").alias("latest_yield_pct"),
            yield_on("comparison_date").alias("comparison_yield_pct"),
        )
        .withColumn(
            "yield_change", difference("latest_yield_pct", "comparison_yield_pct")
        )
    )


def latest_curves(current: DataFrame, on_or_before: date | None = None) -> DataFrame:
    """Return all points for each curve's latest date, optionally on or before a cutoff date."""
    if on_or_before is not None:
        current = current.filter(col("curve_date") <= on_or_before)
    latest = current.groupBy("curve_id").agg(F.max("curve_date").alias("curve_date"))
    return current.join(latest, CURVE_DATE_KEY, "left_semi").select(
        *OBSERVATION_KEY, "maturity_label", "yield_pct"
    )


def curve_snapshots(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For each request, return the current points for its curve's latest date on or before its ``curve_date``.

    Distinct cutoffs are unioned and sorted with the quoted dates to avoid comparing each request with every date.
    """
    current = open_versions(history)
    cutoffs = requests.select(
        "request_id", "curve_id", coalesce("curve_date", lit(date.max)).alias("day")
    ).distinct()
    quoted_dates = current.select(
        "curve_id", col("curve_date").alias("day"), col("curve_date").alias("quoted")
    )
    snapshot_dates = (
        quoted_dates.unionByName(cutoffs.drop("request_id"), allowMissingColumns=True)
        .groupBy("curve_id", "day")
        .agg(F.max("quoted").alias("quoted"))
        .withColumn(
            "curve_date",
            F.max("quoted").over(
                cumulative_window(Window.partitionBy("curve_id").orderBy("day"))
            ),
        )
    )
    return (
        cutoffs.join(snapshot_dates, ["curve_id", "day"])
        .join(current, CURVE_DATE_KEY)
        .withColumnRenamed("curve_date", "snapshot_date")
        .select(
            "request_id",
            "snapshot_date",
            "maturity_months",
            "maturity_label",
            "yield_pct",
        )
    )


def curve_points(history: DataFrame) -> DataFrame:
    """Return each date's current curve as one row of parallel arrays ordered by maturity.

    Duplicates are kept, so the arrays have one element per open version. They are shuffled as counts, then expanded.
    """
    point = struct("maturity_months", "maturity_label", "yield_pct").alias("point")
    point_counts = sort_array(collect_list(struct(point, "copies")))
    points = flatten(
        transform(point_counts, lambda entry: array_repeat(entry.point, entry.copies))
    )
    return (
        open_versions(history)
        .groupBy(*OBSERVATION_KEY, "maturity_label", "yield_pct")
        .agg(count("*").cast("int").alias("copies"))
        .groupBy(*CURVE_DATE_KEY)
        .agg(points.alias("points"))
        .select(
            *CURVE_DATE_KEY,
            size("points").alias("point_count"),
            col("points.maturity_months").alias("maturities"),
            col("points.maturity_label").alias("labels"),
            col("points.yield_pct").alias("yields"),
        )
    )


def interpolated_curves(
    history: DataFrame, grid_months: Sequence[float] = STANDARD_GRID_MONTHS
) -> DataFrame:
    """Linearly interpolate each date's curve onto a standard grid of maturities in months, without extrapolating."""
    quote = struct("maturity_months", "yield_pct")
    by_maturity = Window.partitionBy(*CURVE_DATE_KEY).orderBy("maturity_months")
    intervals = current_yields(history).withColumns(
        {"lower": lag(quote).over(by_maturity), "upper": quote}
    )
    grid_point = col("point")
    lower = col("lower")
    upper = col("upper")
    is_quoted = grid_point == upper.maturity_months
    return (
        intervals.withColumn(
            "point", explode(lit([float(months) for months in grid_months]))
        )
        .filter(
            is_quoted
            | (
                (grid_point > lower.maturity_months)
                & (grid_point < upper.maturity_months)
            )
        )
        .select(
            *CURVE_DATE_KEY,
            grid_point.alias("maturity_months"),
            round_estimate(interpolate(grid_point, lower, upper)).alias("yield_pct"),
            when(is_quoted, grid_point)
            .otherwise(lower.maturity_months)
            .alias("lower_months"),
            upper.maturity_months.alias("upper_months"),
        )
    )


def zero_curve_bootstrap(history: DataFrame) -> DataFrame:
    """Bootstrap discount factors and zero-coupon rates from par yields, assuming semiannual coupons.

    A par bond with coupon c and earlier discount factors summing to S has discount factor (1 - c * S) / (1 + c). The
    recurrence needs a coupon for every period, so only dates with a quote of six months or less can be bootstrapped.
    """
    months = col("maturity_months")
    period = col("period")
    factor = col("discount_factor")
    by_maturity = Window.partitionBy(*CURVE_DATE_KEY).orderBy(months)

    # Linearly interpolate coupons for the periods between each quote and the previous one.
    slope = (col("yield_pct") - lag("yield_pct").over(by_maturity)) / (
        months - lag(months).over(by_maturity)
    )
    quotes = (
        current_yields(history.filter(months <= LONGEST_BOND_MONTHS))
        .withColumn(
            "period", floor(greatest(months, lit(0.0)) / COUPON_MONTHS).cast("int")
        )
        .withColumns(
            {
                "slope": coalesce(slope, lit(0.0)),
                "first_due": lag(period, 1, 0).over(by_maturity) + 1,
            }
        )
    )

    def interpolate_coupon(coupon_period: Column) -> Column:
        return (
            col("yield_pct") + col("slope") * (coupon_period * COUPON_MONTHS - months)
        ) / _ANNUAL_PERCENT

    def discount_factor(annuity: Column, coupon: Column) -> Column:
        return (1.0 - coupon * annuity) / (1.0 + coupon)

    interval_coupons = when(
        period >= col("first_due"),
        transform(sequence("first_due", period), interpolate_coupon),
    )
    coupons = flatten(
        collect_list(interval_coupons).over(cumulative_window(by_maturity))
    )
    annuity = aggregate(
        F.slice("coupons", 1, period - 1),
        lit(0.0),
        lambda acc, c: acc + discount_factor(acc, c),
    )
    zero_pct = round_estimate(_ANNUAL_PERCENT * (F.pow(factor, -1 / period) - 1))
    return (
        quotes.withColumns(
            {
                "coupons": coupons,
                "shortest": F.min(months).over(cumulative_window(by_maturity)),
            }
        )
        .filter(
            (col("shortest") <= COUPON_MONTHS)
            & (months > 0)
            & (months % COUPON_MONTHS == 0)
        )
        .withColumn(
            "discount_factor", discount_factor(annuity, element_at("coupons", period))
        )
        .select(
            *OBSERVATION_KEY,
            "discount_factor",
            when(factor > 0, zero_pct).alias("zero_pct"),
        )
    )


def forward_rates(history: DataFrame) -> DataFrame:
    """Compute semiannually compounded forward rates between adjacent maturities from each date's discount factors."""
    by_maturity = Window.partitionBy(*CURVE_DATE_KEY).orderBy("to_months")
    start_factor = lag("discount_factor", 1, 1.0).over(by_maturity)
    end_factor = col("discount_factor")
    periods = (col("to_months") - col("from_months")) / COUPON_MONTHS
    rate = when(
        least(start_factor, end_factor) > 0,
        F.pow(start_factor / end_factor, 1 / periods) - 1,
    )
    return (
        zero_curve_bootstrap(history)
        .withColumnRenamed("maturity_months", "to_months")
        .withColumn("from_months", lag("to_months", 1, 0.0).over(by_maturity))
        .select(
            *CURVE_DATE_KEY,
            "from_months",
            "to_months",
            round_estimate(_ANNUAL_PERCENT * rate).alias("forward_pct"),
        )
    )
