"""Publish tables derived from the stored history. Each job overwrites its previous output and returns the result."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trunc

from curveledger.domain import MAX_AGE_DAYS, METRIC_RULES, health_rules
from curveledger.functions.events import derive_final_state
from curveledger.operators.expectations import rule_counts, summarize_rules
from curveledger.plans.current import current_rows
from curveledger.plans.health import curve_days, table_health, with_health_checks
from curveledger.plans.metrics import curve_metrics
from curveledger.sources.layouts import BY_DATE, BY_MONTH_AND_MATURITY
from curveledger.sources.tables import PartitionedTable, overwrite_table


def publish_current(history: DataFrame, folder: str) -> DataFrame:
    """Write the current record versions to ``current`` using the date-based layout."""
    return overwrite_table(current_rows(history), f"{folder}/current", BY_DATE)


def publish_metrics(history: DataFrame, folder: str) -> DataFrame:
    """Write daily metrics to ``metrics``. Rows that violate a warn rule are kept and counted in ``metric_rules``."""
    flagged = curve_metrics(current_rows(history)).withColumns(
        {rule.name: rule.holds() for rule in METRIC_RULES}
    )
    metrics = overwrite_table(flagged, f"{folder}/metrics", BY_DATE)
    overwrite_table(
        rule_counts(metrics, METRIC_RULES, ["curve_id"]), f"{folder}/metric_rules"
    )
    return metrics


def publish_health(
    history: DataFrame,
    expected_curves: DataFrame,
    folder: str,
    today: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Write each curve's checks to ``health``, and its update state and violated rules to ``health_updates``."""
    curves = history.select("curve_id").union(expected_curves.select("curve_id"))
    check_results = with_health_checks(
        table_health(curve_days(current_rows(history)), today, curves), max_age_days
    )
    health = overwrite_table(check_results, f"{folder}/health")
    updates = summarize_rules(health, health_rules(max_age_days), ["curve_id"]).select(
        "curve_id",
        derive_final_state(col("broken_rules")).alias("state"),
        "broken_rules",
    )
    overwrite_table(updates, f"{folder}/health_updates")
    return health


def cluster_history(history: DataFrame, folder: str) -> PartitionedTable:
    """Write the history to ``clustered_history``, partitioned by month with files sorted by date and maturity."""
    table = PartitionedTable(
        history.sparkSession,
        f"{folder}/clustered_history",
        history.schema,
        BY_MONTH_AND_MATURITY,
    )
    table.overwrite(history)
    return table


def read_date_range(
    table: PartitionedTable, start_date: date, end_date: date
) -> DataFrame:
    """Read an inclusive date range from the clustered history, pruning monthly partitions outside the range."""
    months = range(
        start_date.year * 100 + start_date.month,
        end_date.year * 100 + end_date.month + 1,
    )
    return table.read(months).filter(col("curve_date").between(start_date, end_date))


def compute_reconciliation_totals(history: DataFrame) -> DataFrame:
    """Compute totals per month and maturity for reconciling a written history with its source."""
    return history.groupBy(
        trunc("curve_date", "month").alias("month_start"), "maturity_months"
    ).agg(
        count("*").alias("versions"),
        count_if(col("end_at").isNull()).alias("open_versions"),
        count_distinct("curve_id").alias("curves"),
        F.min("yield_pct").alias("min_yield_pct"),
        F.max("yield_pct").alias("max_yield_pct"),
    )
