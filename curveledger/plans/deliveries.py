"""Audits of repeated file deliveries: revised values, late-arriving data, and values omitted from later files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from curveledger.domain import (
    CURVE_DATE_KEY,
    FILE_KEY,
    OBSERVATION_RULES,
    OBSERVATION_KEY,
)
from curveledger.functions.csv_text import parse_date
from curveledger.functions.instants import seconds_between
from curveledger.operators.expectations import passes_all_rules
from curveledger.operators.skew import max_per_key
from curveledger.operators.timeline import Running, Timeline
from curveledger.plans.observations import (
    LINEAGE_COLUMNS,
    to_observations,
    valid_observations,
)

# Orders deliveries from oldest to newest. File name and yield are tiebreakers that make the order deterministic.
DELIVERY_ORDER = ["file_modified_at", "source_file", "yield_pct"]


def latest_deliveries(observations: DataFrame) -> DataFrame:
    """Return the latest valid observation for each observation key."""
    return max_per_key(
        valid_observations(observations), OBSERVATION_KEY, DELIVERY_ORDER
    )


def delivery_sequence(observations: DataFrame) -> DataFrame:
    """Deduplicate valid observations by key and file modification time, and add ``previous_yield_pct``."""

    def deduplicate_and_lag(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = timeline.winners(df, ["source_file", "yield_pct"])
        return timeline.look_back(
            deduplicated, 1, previous_yield_pct=lag("yield_pct").over
        )

    return Timeline(OBSERVATION_KEY, "file_modified_at").apply(
        valid_observations(observations), deduplicate_and_lag
    )


def file_lineage(raw: DataFrame) -> DataFrame:
    """Return the load count, row counts and ingestion delay for each file in the raw table."""
    return raw.groupBy(*FILE_KEY, "file_modified_at").agg(
        count_distinct("ingested_at").alias("loads"),
        count("*").alias("raw_rows"),
        count("rescued_data").alias("rescued_rows"),
        seconds_between("file_modified_at", F.min("ingested_at")).alias(
            "load_delay_seconds"
        ),
    )


def reload_outcomes(observations: DataFrame) -> DataFrame:
    """Count the invalid, superseded, new, revised and unchanged rows in each file."""
    delivery_key = [*FILE_KEY, "file_modified_at"]
    input_counts = observations.groupBy(*delivery_key).agg(
        count("*").alias("input_rows"),
        count_if(~passes_all_rules(OBSERVATION_RULES)).alias("invalid_rows"),
    )
    current = col("yield_pct")
    previous = col("previous_yield_pct")
    outcomes = {
        "new_rows": previous.isNull(),
        "revised_rows": current != previous,
        "unchanged_rows": current == previous,
    }
    outcome_counts = (
        delivery_sequence(observations)
        .groupBy(*delivery_key)
        .agg(
            count("*").alias("winners"),
            *[count_if(condition).alias(name) for name, condition in outcomes.items()],
        )
    )
    superseded = col("input_rows") - col("invalid_rows") - col("winners")
    return (
        input_counts.join(outcome_counts, delivery_key, "left")
        .fillna(0, ["winners", *outcomes])
        .select(
            *delivery_key,
            "input_rows",
            "invalid_rows",
            superseded.alias("superseded_rows"),
            *outcomes,
        )
    )


def late_deliveries(observations: DataFrame) -> DataFrame:
    """Return loads containing keys already loaded from a newer file, with late row counts and maximum lateness."""
    valid = valid_observations(observations).select(*OBSERVATION_KEY, *LINEAGE_COLUMNS)

    def with_newest_loaded(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running(
            timeline.with_copies(df), newest_loaded=Running.max(col("file_modified_at"))
        )

    # Rows in the same load are ordered by file modification time, so they are never late relative to each other.
    with_high_watermark = Timeline(
        OBSERVATION_KEY, "ingested_at", ["file_modified_at"]
    ).apply(valid, with_newest_loaded)
    lateness = seconds_between("file_modified_at", "newest_loaded")
    return (
        with_high_watermark.groupBy(*FILE_KEY, "ingested_at")
        .agg(
            F.sum("copies").alias("valid_rows"),
            F.sum(when(lateness > 0, col("copies"))).alias("late_rows"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
        .filter("late_rows > 0")
    )


def withdrawn_values(raw: DataFrame) -> DataFrame:
    """Return values that remain current but are blank or invalid in later deliveries of the same curve date."""
    dated = raw.select(
        "curve_id", parse_date(col("date_text")).alias("curve_date"), "file_modified_at"
    )
    deliveries = dated.filter("curve_date IS NOT NULL").distinct()
    newest_first = deliveries.withColumn(
        "countdown", timestamp_micros(-unix_micros("file_modified_at"))
    )
    ranked = Timeline(CURVE_DATE_KEY, "countdown").running(
        newest_first,
        newest_file_at=Running.max(col("file_modified_at")),
        recency=Running.sum(lit(1)),
    )
    return (
        latest_deliveries(to_observations(raw))
        .join(ranked.filter("recency > 1"), [*CURVE_DATE_KEY, "file_modified_at"])
        .select(
            *OBSERVATION_KEY,
            "yield_pct",
            col("file_modified_at").alias("last_confirmed_at"),
            "newest_file_at",
            (col("recency") - 1).alias("missed_deliveries"),
        )
    )
