"""Build, merge, audit and repair the SCD Type 2 yield history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from curveledger.domain import CURVE_DATE_KEY, OBSERVATION_KEY
from curveledger.functions.headers import maturity_label
from curveledger.functions.instants import instant
from curveledger.operators.joins import salted_join
from curveledger.operators.skew import HotKeys, max_per_key
from curveledger.operators.timeline import Timeline
from curveledger.operators.versions import build_versions, open_versions

HISTORY_COLUMNS = [
    *OBSERVATION_KEY,
    "maturity_label",
    "yield_pct",
    "source_file",
    "start_at",
    "end_at",
]
OBSERVATION_LOG_COLUMNS = [
    *OBSERVATION_KEY,
    "yield_pct",
    "source_file",
    "file_modified_at",
]


def build_yield_versions(valid: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Build the history of valid observations by file modification time, opening a version when the yield changes.

    Returns ``HISTORY_COLUMNS`` and ``confirmed_at``. Hot keys are detected from the input unless ``hot`` is given.
    """
    versions = build_versions(
        valid, OBSERVATION_KEY, "file_modified_at", ["yield_pct"], ["source_file"], hot
    )
    labelled = versions.withColumn(
        "maturity_label", maturity_label(col("maturity_months"))
    )
    return labelled.select(*HISTORY_COLUMNS, "confirmed_at")


def compacted_log(
    observations: DataFrame, horizon: datetime | None = None
) -> DataFrame:
    """Deduplicate observations by key and file modification time, and compact those before ``horizon``, if given.

    Assumes no more files older than the horizon will arrive, so each run of equal yields before it needs only its
    first and last observation.
    """

    def compact(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = timeline.winners(df, ["source_file", "yield_pct"])
        if horizon is None:
            return deduplicated
        # Each observation at or after the horizon forms its own run, so it is always retained.
        mtime = col("file_modified_at")
        marked = deduplicated.withColumns(
            {
                "first_file": col("source_file"),
                "recent": when(mtime >= instant(horizon), mtime),
            }
        )
        runs = timeline.runs(
            marked, ["yield_pct", "recent"], first=["first_file"], last=["source_file"]
        )
        first = struct(
            col("start_at").alias("file_modified_at"),
            col("first_file").alias("source_file"),
        )
        last = struct(col("last_at").alias("file_modified_at"), "source_file")
        return runs.select(
            *OBSERVATION_KEY, "yield_pct", inline(array_distinct(array(first, last)))
        )

    return (
        Timeline(OBSERVATION_KEY, "file_modified_at")
        .apply(observations, compact)
        .select(*OBSERVATION_LOG_COLUMNS)
    )


def diff_versions(
    left_observations: DataFrame, right_observations: DataFrame
) -> DataFrame:
    """Return the symmetric difference of the versions built from two sets of observations."""
    combined = build_yield_versions(left_observations).union(
        build_yield_versions(right_observations)
    )
    return combined.groupBy(*combined.columns).count().filter("count = 1").drop("count")


def _as_observations(history: DataFrame) -> DataFrame:
    return history.withColumnRenamed("start_at", "file_modified_at").select(
        *OBSERVATION_LOG_COLUMNS
    )


def repaired_history(history: DataFrame) -> DataFrame:
    """Rebuild contiguous versions, with one open version per key, from only the stored start times and yields."""
    return build_yield_versions(_as_observations(history)).select(*HISTORY_COLUMNS)


def merged_history(history: DataFrame, valid: DataFrame) -> DataFrame:
    """Merge valid observations into the history.

    Versions of each affected key are rebuilt from its stored start times and the new observations, so late-arriving
    files are applied in event-time order. All other rows are unchanged.
    """
    hot = HotKeys.find(CURVE_DATE_KEY, history, valid)
    stored = history.withColumn("stored", struct("maturity_label", "end_at"))
    stored = stored.withColumnRenamed("start_at", "file_modified_at").select(
        *OBSERVATION_LOG_COLUMNS, "stored"
    )
    is_new = isnull("stored")

    def flag_affected(df: DataFrame) -> DataFrame:
        # Follow join semantics: a key containing a null never matches.
        triggers_rebuild = is_new & expr(
            " AND ".join(f"{name} IS NOT NULL" for name in OBSERVATION_KEY)
        )
        return hot.deal(df).withColumn(
            "touched",
            is_new
            | bool_or(triggers_rebuild).over(Window.partitionBy(*OBSERVATION_KEY)),
        )

    def flag_affected_hot(df: DataFrame) -> DataFrame:
        incoming_keys = (
            df.filter(is_new)
            .select(*OBSERVATION_KEY, lit(True).alias("touched"))
            .distinct()
        )
        joined = salted_join(
            df,
            incoming_keys,
            OBSERVATION_KEY,
            ["file_modified_at", "source_file", "yield_pct"],
            "left",
        )
        return joined.withColumn("touched", is_new | isnotnull("touched"))

    # Both branches below read the same columns, so they share one shuffle, which the rebuild also reuses.
    flagged = hot.apart(
        flag_affected,
        flag_affected_hot,
        stored.unionByName(
            valid.select(*OBSERVATION_LOG_COLUMNS), allowMissingColumns=True
        ),
    )
    unaffected = (
        flagged.filter("NOT touched")
        .select("*", "stored.*")
        .withColumnRenamed("file_modified_at", "start_at")
    )
    rebuilt = build_yield_versions(
        flagged.filter("touched").select(*OBSERVATION_LOG_COLUMNS), hot
    )
    return unaffected.select(*HISTORY_COLUMNS).union(rebuilt.select(*HISTORY_COLUMNS))


def confirmed_values(history: DataFrame) -> DataFrame:
    """Return the ``yield_pct`` of each key's latest open version, with its start time as ``confirmed_at``."""
    latest = max_per_key(
        open_versions(history), OBSERVATION_KEY, ["start_at", "yield_pct"]
    )
    return latest.select(
        *OBSERVATION_KEY, "yield_pct", col("start_at").alias("confirmed_at")
    )


def upsert_values(confirmed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert candidates into the confirmed values. An existing value is overwritten only by a strictly newer file.

    ``action`` indicates whether the value was 'inserted', 'updated' from ``previous_yield_pct``, or 'unchanged'.
    """
    updates = candidates.select(
        *OBSERVATION_KEY, col("yield_pct").alias("offered_pct"), "file_modified_at"
    )
    existing = col("yield_pct")
    incoming = col("offered_pct")
    should_apply = existing.isNull() | (col("file_modified_at") > col("confirmed_at"))
    action = (
        when(existing.isNull(), "inserted")
        .when(should_apply & (incoming != existing), "updated")
        .otherwise("unchanged")
    )
    return confirmed.join(updates, OBSERVATION_KEY, "full").select(
        *OBSERVATION_KEY,
        when(should_apply, incoming).otherwise(existing).alias("yield_pct"),
        when(should_apply, col("file_modified_at"))
        .otherwise(col("confirmed_at"))
        .alias("confirmed_at"),
        existing.alias("previous_yield_pct"),
        action.alias("action"),
    )


def find_history_defects(history: DataFrame) -> DataFrame:
    """Count defects that would make point-in-time reads incorrect, per observation key and defect type."""
    versions = history.select(
        *OBSERVATION_KEY,
        "start_at",
        "end_at",
        "yield_pct",
        isnull("end_at").alias("is_open"),
    )
    version = struct("end_at", "yield_pct")
    paired = Timeline(
        OBSERVATION_KEY, "start_at", ["is_open", "end_at", "yield_pct"]
    ).apply(
        versions,
        lambda df, timeline: timeline.look_back(
            timeline.with_copies(df), 1, previous=lag(version).over
        ),
    )
    start, copies = col("start_at"), col("copies")

    def weighted_count_if(condition: Column, weight: Column = copies) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    def build_pair_checks(predecessor: Column) -> dict[str, Column]:
        return {
            "overlap": predecessor.isNotNull()
            & (predecessor.end_at.isNull() | (predecessor.end_at > start)),
            "gap": predecessor.end_at < start,
            "unchanged_value": predecessor.yield_pct == col("yield_pct"),
        }

    # A row stored n times is compared once with the previous row and n - 1 times with its own duplicate.
    previous_checks = build_pair_checks(col("previous"))
    duplicate_checks = build_pair_checks(version)
    open_count = weighted_count_if(col("is_open"))
    counts = {
        "several_open": when(open_count > 1, open_count),
        "none_open": (open_count == 0).cast("bigint"),
        "empty_interval": weighted_count_if(col("end_at") <= start),
    }
    for name in previous_checks:
        counts[name] = count_if(previous_checks[name]) + weighted_count_if(
            duplicate_checks[name], copies - 1
        )
    return (
        paired.groupBy(*OBSERVATION_KEY)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .unpivot(OBSERVATION_KEY, list(counts), "defect", "occurrences")
        .filter("occurrences > 0")
    )
