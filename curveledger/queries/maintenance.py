"""Deployment maintenance: full rebuilds, log compaction and SQL access to the stored layers."""

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curveledger.domain import FILE_KEY, OBSERVATION_KEY, observation_rules
from curveledger.functions.events import UNKNOWN, UPDATE_PROGRESS, build_state_sql
from curveledger.functions.instants import instant
from curveledger.functions.sql_text import identifier
from curveledger.jobs.daily import open_ledger
from curveledger.jobs.refresh import Ledger
from curveledger.operators.joins import join_salting_hot_keys, sum_tables_by_key
from curveledger.plans.history import OBSERVATION_LOG_COLUMNS
from curveledger.plans.observations import valid_observations
from curveledger.queries import end_to_end, quality
from curveledger.session import run_concurrently, materialize, scratch_folder
from curveledger.sources.inputs import read_table
from curveledger.streaming.history import HistoryStore
from curveledger.streaming.replay import split_by_arrival

# When the rules changed, and the yield range they allowed before the change.
RULES_CHANGED_AT = datetime(2025, 2, 1, tzinfo=timezone.utc)
OUTDATED_RULES = observation_rules(0, 20)

# Late-data cutoff: no more files with an earlier modification time are expected.
HORIZON = datetime(2025, 2, 1, tzinfo=timezone.utc)

_CURVE_OVERVIEW = """
WITH signals AS (
    SELECT curve_id, max(struct(curve_date AS signal_date, spread_10y_2y, curve_shape)) AS newest
    FROM {namespace}.daily_metrics WHERE spread_10y_2y IS NOT NULL GROUP BY curve_id
), progress AS (
    SELECT curve_id, max(struct(event_ts, event_id, details)).details AS details, true AS is_logged
    FROM {namespace}.events WHERE event_type = '{progress}' GROUP BY curve_id
)
SELECT curve_id, coalesce(raw_rows, 0) AS raw_rows, coalesce(versions, 0) AS versions,
    coalesce(current_rows, 0) AS current_rows, newest.*, healthy, IF(is_logged, {state}, '{unknown}') AS state
FROM {namespace}.health
LEFT JOIN (SELECT curve_id, count(*) AS raw_rows FROM {namespace}.raw_rows GROUP BY ALL) USING (curve_id)
LEFT JOIN (SELECT curve_id, count(*) AS versions FROM {namespace}.history GROUP BY ALL) USING (curve_id)
LEFT JOIN (SELECT curve_id, count(*) AS current_rows FROM {namespace}.current_values GROUP BY ALL) USING (curve_id)
LEFT JOIN signals USING (curve_id)
LEFT JOIN progress USING (curve_id)
"""


def rebuild_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a live deployment after a rule change, run a regular update, and report layer sizes at each stage.

    Returns one row per stage and curve. 'old' covers the files loaded before the change, under the outdated rules;
    'rebuilt' covers the same files under the current rules; 'updated' also includes all remaining files.
    """
    raw = read_table(spark, data_dir, "raw_yields")
    root = scratch_folder(spark, "rebuild")
    loaded_before_change = (F.min("ingested_at") < instant(RULES_CHANGED_AT)).alias(
        "is_early"
    )
    files = materialize(raw.groupBy(*FILE_KEY).agg(loaded_before_change), "files")
    pre_change_files = files.filter("is_early").select(*FILE_KEY)

    outdated_ledger = open_ledger(spark, root, OUTDATED_RULES)
    outdated_ledger.raw.append_rows(
        join_salting_hot_keys(
            raw, pre_change_files, FILE_KEY, ["date_text"], "left_semi"
        )
    )
    outdated_ledger.refresh(RULES_CHANGED_AT.date(), expected_curves=files)
    snapshots = [_snapshot_layer_sizes(outdated_ledger, "old")]

    ledger = open_ledger(spark, root)
    ledger.rebuild(RULES_CHANGED_AT.date())
    snapshots.append(_snapshot_layer_sizes(ledger, "rebuilt"))

    ledger.raw.append_rows(
        join_salting_hot_keys(
            raw, pre_change_files, FILE_KEY, ["date_text"], "left_anti"
        )
    )
    ledger.refresh(end_to_end.TODAY)
    return reduce(
        DataFrame.union, [*snapshots, _snapshot_layer_sizes(ledger, "updated")]
    )


def _snapshot_layer_sizes(ledger: Ledger, stage: str) -> DataFrame:
    """Return row counts and health per curve, materialized because the next stage overwrites the tables."""
    inverted_expr = "int(curve_shape = 'inverted') AS inverted_dates"
    counts = sum_tables_by_key(
        ["curve_id"],
        ledger.history.versions.read().selectExpr("curve_id", "1 AS versions"),
        ledger.current.read().selectExpr("curve_id", "1 AS current_rows"),
        ledger.metrics.read().selectExpr("curve_id", "1 AS metric_rows", inverted_expr),
    )
    sizes = (
        ledger.health.read().join(counts, "curve_id", "left").fillna(0, counts.columns)
    )
    snapshot = sizes.select(
        lit(stage).alias("stage"), *counts.columns, "latest_curve_date", "healthy"
    )
    return materialize(snapshot, "layer-sizes")


def observation_log_compaction(
    spark: SparkSession, data_dir: str, horizon: datetime | None = HORIZON
) -> DataFrame:
    """Compact the observation log to the rows still needed to handle late-arriving files.

    Returns one row per retained observation. All rows at or after ``horizon`` are retained; before it, each run of
    equal yields keeps only its first and last row. The compacted log is verified to produce the same history.
    """
    store = HistoryStore(spark, scratch_folder(spark, "compaction"))
    observations = valid_observations(read_table(spark, data_dir, "yield_observations"))
    for batch_id, batch in enumerate(split_by_arrival(observations, "ingested_at")):
        store.log.append(batch_id, batch.select(*OBSERVATION_LOG_COLUMNS))
    store.compact(horizon)
    return store.log.read().select(
        *OBSERVATION_KEY, "file_modified_at", "yield_pct", "source_file"
    )


def stored_layers_sql(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write every layer, register it in a SQL namespace, and query each curve's latest signal, health and state.

    Returns one row per health-checked curve. If ``namespace`` is omitted, a unique one is generated to avoid name
    collisions between calls.
    """
    namespace = namespace or f"curveledger_{uuid.uuid4().hex}"
    ledger = open_ledger(spark, scratch_folder(spark, "layers"))
    history = read_table(spark, data_dir, "yield_history")
    run_concurrently(
        spark,
        lambda: ledger.raw.append_rows(read_table(spark, data_dir, "raw_yields")),
        lambda: ledger.history.versions.overwrite(
            history.withColumn("confirmed_at", col("start_at"))
        ),
        lambda: ledger.events.append(0, read_table(spark, data_dir, "run_events")),
    )
    ledger.derive(
        None,
        ledger.known_curves(history, read_table(spark, data_dir, "job_runs")),
        quality.TODAY,
    )
    ledger.name_layers(namespace)
    format_args = {
        "namespace": identifier(namespace),
        "progress": UPDATE_PROGRESS,
        "unknown": UNKNOWN,
    }
    return spark.sql(_CURVE_OVERVIEW.format(state=build_state_sql(), **format_args))
