"""Date and maturity coverage of each curve, relative to the business calendar and its own quoted dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    weekday,
)

from curveledger.domain import CURVE_DATE_KEY, SERIES_KEY
from curveledger.operators.joins import salted_join
from curveledger.operators.versions import open_versions
from curveledger.plans.current import curve_window, series_window, current_series

MAX_CARRY_DAYS = 7


def filter_business_days(
    df: DataFrame, date_col: str, holidays: DataFrame
) -> DataFrame:
    """Keep rows whose ``date_col`` is a weekday and not a holiday."""
    # Distinct holiday dates are bounded by the calendar, so they are safe to broadcast.
    holiday_dates = broadcast(
        holidays.select(col("holiday_date").alias(date_col)).distinct()
    )
    return df.filter(weekday(date_col) < 5).join(holiday_dates, date_col, "left_anti")


def missing_business_days(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the ranges of missing business days between consecutive quoted dates of each curve."""
    quoted_dates = open_versions(history).select(*CURVE_DATE_KEY).distinct()
    gaps = (
        quoted_dates.withColumn("next_date", lead("curve_date").over(curve_window()))
        .withColumnRenamed("curve_date", "previous_date")
        .filter(datediff("next_date", "previous_date") > 1)
    )
    gap_days = gaps.withColumn(
        "day", explode(sequence(date_add("previous_date", 1), date_sub("next_date", 1)))
    )
    return (
        filter_business_days(gap_days, "day", holidays)
        .groupBy(*gaps.columns)
        .agg(
            F.min("day").alias("first_missing_date"),
            F.max("day").alias("last_missing_date"),
            count("*").alias("missing_days"),
        )
    )


def calendar_filled_yields(
    history: DataFrame, holidays: DataFrame, max_carry_days: int = MAX_CARRY_DAYS
) -> DataFrame:
    """Forward-fill each series on business days up to its curve's last date, by at most ``max_carry_days``."""
    curve_end_dates = (
        open_versions(history)
        .groupBy("curve_id")
        .agg(F.max("curve_date").alias("curve_end"))
    )
    quotes = (
        current_series(history)
        .withColumn("next_date", lead("curve_date").over(series_window()))
        .withColumnRenamed("curve_date", "quoted_date")
    )
    valid_through = coalesce(date_sub("next_date", 1), "curve_end")
    fill_days = least(datediff(valid_through, "quoted_date"), lit(max_carry_days))
    filled = (
        salted_join(quotes, curve_end_dates, ["curve_id"], ["quoted_date"])
        .withColumn("age", explode(sequence(lit(0), fill_days)))
        .withColumn("curve_date", date_add("quoted_date", "age"))
    )
    return filter_business_days(filled, "curve_date", holidays).select(
        *CURVE_DATE_KEY,
        "maturity_months",
        "yield_pct",
        "quoted_date",
        (col("age") > 0).alias("carried")
    )


def tenor_coverage(history: DataFrame) -> DataFrame:
    """Return each maturity's first and last quoted dates and the number of curve dates missing in between."""
    curve_dates = (
        open_versions(history)
        .groupBy(*CURVE_DATE_KEY)
        .agg(collect_set("maturity_months").alias("maturities"))
        .withColumn("day_number", row_number().over(curve_window()).cast("bigint"))
        .withColumn("is_last_day", lead("curve_date").over(curve_window()).isNull())
    )
    # Repartition by series; the existing partitioning would keep all series of a large curve in one task.
    quotes = (
        curve_dates.withColumn("maturity_months", explode("maturities"))
        .drop("maturities")
        .repartition(*SERIES_KEY)
    )
    day_number = col("day_number")
    return (
        quotes.withColumn(
            "gap",
            coalesce(day_number - lag(day_number).over(series_window()) - 1, lit(0)),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("curve_date").alias("first_date"),
            F.max("curve_date").alias("last_date"),
            count("*").alias("quoted_dates"),
            F.sum("gap").alias("missing_dates"),
            F.max("gap").alias("longest_gap"),
            (F.min(day_number) > 1).alias("added_later"),
            (~bool_or("is_last_day")).alias("discontinued"),
        )
    )
