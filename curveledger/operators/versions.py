"""Build SCD Type 2 histories from repeated observations and query them at a point in time.

A version is valid from ``start_at`` (inclusive) to ``end_at`` (exclusive; null for the current version).
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curveledger.functions.instants import instant
from curveledger.operators.skew import HotKeys
from curveledger.operators.timeline import Timeline


def build_versions(
    observations: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tracked_cols: Sequence[str],
    precedence_cols: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build each key's ``tracked_cols`` history in ``timestamp_col`` order. A, A gives one version; A, B, A three.

    Observations with the same key and timestamp are deduplicated by the greatest ``precedence_cols``, then the
    greatest tracked values, so no version has zero duration and input order does not matter. Each version takes
    ``precedence_cols`` and its ``confirmed_at`` timestamp from the latest observation that confirmed it.
    """

    def compute_runs(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.runs(
            timeline.winners(df, [*precedence_cols, *tracked_cols]),
            tracked_cols,
            last=precedence_cols,
        )

    runs = Timeline(keys, timestamp_col).apply(observations, compute_runs, hot)
    return runs.drop("length").withColumnRenamed("last_at", "confirmed_at")


def is_valid_at(timestamp: Column) -> Column:
    """Return a condition that is true for versions valid at ``timestamp``."""
    return (timestamp >= col("start_at")) & (
        (timestamp < col("end_at")) | col("end_at").isNull()
    )


def open_versions(history: DataFrame) -> DataFrame:
    """Return the current versions."""
    return history.filter("end_at IS NULL")


def versions_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``, ignoring later corrections."""
    return history.filter(is_valid_at(instant(timestamp)))
