"""Assign files to the job runs that load them and compute the curve state after each run, for many runs at once.

A curve's runs are ordered by start time and id, and ``step`` is their 1-based sequence number. Nothing is ever deleted
from the history, so the state after a step consists of the observations first loaded at or before that step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    unix_micros,
    when,
)

from curveledger.domain import (
    CURVE_DATE_KEY,
    FILE_KEY,
    KEY_YIELDS,
    SPREAD_LEGS,
    OBSERVATION_KEY,
)
from curveledger.functions.yields import value_at_benchmark, is_benchmark
from curveledger.operators.joins import join_salting_hot_keys
from curveledger.operators.timeline import Running, Timeline
from curveledger.sources.landing import landing_run_id


def with_steps(runs: DataFrame) -> DataFrame:
    """Add ``step``, the 1-based sequence number of each run within its curve."""
    run_timeline = Timeline(["curve_id"], "started_at", ["run_id"])
    return run_timeline.apply(
        runs, lambda df, timeline: timeline.running(df, step=Running.sum(lit(1)))
    )


def with_loading_run(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``loaded_by``, the id of the run that loads each file, and drop files that no run loads.

    A file is loaded by its curve's first run with ``refreshes`` set, at or after the run that landed it. A file that
    was not landed by any of the ``runs`` is treated as older than all of them.
    """
    landed = files.withColumn("run_id", landing_run_id()).join(
        runs.select("run_id", "started_at"), "run_id", "left"
    )
    refresh_runs = runs.filter("refreshes").select(
        "curve_id", "started_at", "run_id", col("run_id").alias("loader")
    )
    files_and_runs = landed.unionByName(
        refresh_runs, allowMissingColumns=True
    ).withColumns(
        {
            "countdown": coalesce(-unix_micros("started_at"), lit(1 << 62)),
            "id_countdown": bitwise_not("run_id"),
            "is_file": isnull("loader"),
        }
    )
    reverse_timeline = Timeline(["curve_id"], "countdown", ["id_countdown", "is_file"])
    assigned = reverse_timeline.apply(
        files_and_runs,
        lambda df, timeline: timeline.running(
            df, loaded_by=Running.last(col("loader"))
        ),
    )
    return assigned.filter("is_file AND loaded_by IS NOT NULL").select(
        *files.columns, "loaded_by"
    )


def state_after_steps(
    runs: DataFrame, files: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute ``current_rows``, ``latest_curve_date``, ``metric_rows`` and ``warned_dates`` per curve and ``step``.

    ``files`` holds the step that loaded each file, or 0 for files loaded before the runs. ``observations`` holds the
    valid rows of those files.
    """
    observation_steps = join_salting_hot_keys(
        observations, files.select(*FILE_KEY, "step"), FILE_KEY, ["curve_date"]
    )
    first_steps = observation_steps.groupBy(*OBSERVATION_KEY).agg(
        F.min("step").alias("step")
    )
    leg_steps = [F.max(value_at_benchmark(name, col("step"))) for name in SPREAD_LEGS]
    per_date = first_steps.groupBy(*CURVE_DATE_KEY).agg(
        collect_list("step").alias("values"),
        F.min(when(is_benchmark(KEY_YIELDS), col("step"))).alias("has_metrics"),
        when(isnotnull(sum(leg_steps)), greatest(*leg_steps)).alias("has_spread"),
    )
    step = col("step")
    increments = per_date.withColumn("step", explode(array_distinct("values"))).select(
        *CURVE_DATE_KEY,
        "step",
        size(F.filter("values", lambda first_step: first_step == step)).alias("values"),
        step.eqNullSafe(col("has_metrics")).cast("int").alias("metrics"),
        step.eqNullSafe(col("has_spread")).cast("int").alias("spreads"),
    )
    all_steps = increments.unionByName(
        runs.select("curve_id", "step"), allowMissingColumns=True
    ).fillna(0)
    sums = [F.sum(name).alias(name) for name in ("values", "metrics", "spreads")]
    per_step = all_steps.groupBy("curve_id", "step").agg(
        F.max("curve_date").alias("curve_date"), *sums
    )
    totals = {
        "current_rows": Running.sum(col("values")),
        "latest_curve_date": Running.max(col("curve_date")),
        "metric_rows": Running.sum(col("metrics")),
        "warned_dates": Running.sum(col("metrics") - col("spreads")),
    }
    return (
        Timeline(["curve_id"], "step")
        .running(per_step, **totals)
        .select("curve_id", "step", *totals)
    )
