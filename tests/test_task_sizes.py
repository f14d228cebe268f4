"""Tests that task count, not task size, grows with the input, and that large tables avoid unnecessary shuffles."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from curveledger.jobs.daily import open_ledger
from curveledger.jobs.history import get_confirmed_table, upsert_observations
from curveledger.models.revision_risk import revision_risk
from curveledger.operators.joins import join_salting_hot_keys
from curveledger.operators.skew import HOT_KEY_SETTING, TASK_ROWS_SETTING, HotKeys
from curveledger.plans import health, revisions, series
from curveledger.plans.history import find_history_defects, merged_history
from curveledger.plans.observations import filter_publishable
from curveledger.plans.run_totals import state_after_steps
from curveledger.session import configured, materialize, use_small_tasks
from curveledger.streaming.history import HistoryMaintenance, HistoryStore
from curveledger.streaming.load_gate import LoadGate
from curveledger.streaming.replay import replay
from tests.builders import (
    DAY,
    make_current_history,
    make_df,
    at_hour,
    get_physical_plan,
    recording_writes,
    collect_sorted,
)

CURVES, DAYS = 80, 25
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def history(spark):
    """Build a history sized for one task per curve, with two open versions per key and constant yields."""
    quotes = [
        (curve, DAY - timedelta(day), 3.0, 4.0)
        for curve in range(CURVES)
        for day in range(DAYS)
    ]
    with configured(spark, {TASK_ROWS_SETTING: str(2 * DAYS)}):
        yield make_current_history(spark, quotes * 2)


def assert_partitions_balanced(df, expected_rows):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == expected_rows
    assert max(sizes) < expected_rows / 8


def test_rolling_statistics_partitions_are_balanced(history):
    assert_partitions_balanced(
        series.rolling_yield_statistics(history).filter("low_365d = mean_30d"),
        CURVES * DAYS,
    )


@pytest.mark.parametrize(
    ("rows", "tasks"), [(25_000_000, 100), (300_000_000, 200), (3_000_000_000, 2000)]
)
def test_task_count_scales_with_row_count(spark, rows, tasks):
    assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(
        HotKeys(["id"], None, rows).deal(spark.range(9))
    )


def test_rolling_statistics_are_correct_for_hot_dates(spark):
    duplicates = [(1, DAY, 3.0, float(pct)) for pct in range(9)]
    history = make_current_history(
        spark, [*duplicates, (1, DAY - timedelta(1), 3.0, 2.0), (None, DAY, 3.0, 1.0)]
    )
    with configured(spark, {HOT_KEY_SETTING: "3"}):
        actual = collect_sorted(
            series.rolling_yield_statistics(history), "curve_id", "mean_30d"
        )
    assert actual == [(None, 1.0), (1, 2.0), (1, 5.0)]


@pytest.fixture
def split_sizes(monkeypatch):
    """Record the file split size at each Parquet write and return a function to look sizes up by path substring."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        writes.append((path, writer._df.sparkSession.conf.get(SPLIT_SIZE_SETTING)))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda path_fragment: {
        size for path, size in writes if path_fragment in path
    }


def deliveries(spark, *quotes):
    rows = [
        (1, DAY, 3.0, "3M", pct, f"file-{hour}", at_hour(hour), at_hour(hour))
        for pct, hour in quotes
    ]
    return make_df(spark, "yield_observations", rows)


def find_write_plan(writes, path_fragment):
    (plan,) = [plan for path, plan in writes if path_fragment in path]
    return plan


def test_rebuild_uses_small_splits_and_restores_session_config(
    spark, tmp_path, split_sizes
):
    open_ledger(spark, str(tmp_path)).rebuild(DAY)
    assert split_sizes("/observation_log") == split_sizes("/current") == {"4m"}
    assert spark.conf.get(SPLIT_SIZE_SETTING, None) is None


def test_explicit_split_size_is_not_overridden(spark):
    with configured(spark, {SPLIT_SIZE_SETTING: "9m"}), use_small_tasks(spark):
        assert spark.conf.get(SPLIT_SIZE_SETTING) == "9m"


def test_late_file_replays_log_without_salting(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.apply(0, deliveries(spark, (4.0, 1), (4.0, 3), (4.0, 4)))
    with recording_writes() as writes:
        store.apply(1, deliveries(spark, (5.0, 2)))
    assert not re.search(r"_salt#", find_write_plan(writes, "/history"))
    assert collect_sorted(store.versions.read(), "start_at", "yield_pct") == [
        (at_hour(1), 4.0),
        (at_hour(2), 5.0),
        (at_hour(3), 4.0),
    ]


def test_run_totals_join_files_without_salting(spark):
    runs = make_df(spark, "curve_id bigint, step bigint", [(1, 1), (1, 2)])
    files = make_df(
        spark, "curve_id bigint, source_file string, step bigint", [(1, "file-1", 2)]
    )
    states = state_after_steps(runs, files, deliveries(spark, (4.0, 1)))
    assert "_salt#" not in get_physical_plan(states)
    assert collect_sorted(states, "step", "current_rows") == [(1, 0), (2, 1)]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_salting_hot_keys_matches_unsalted_join(spark, how):
    df = make_df(
        spark,
        "key int, n int",
        [(key, n) for key in (1, 2, None) for n in range(5)] + [(3, 0), (4, None)],
    )
    lookup = make_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (3, None), (5, "c"), (None, "d")],
    )
    with configured(spark, {HOT_KEY_SETTING: "3"}):
        joined = join_salting_hot_keys(df, lookup, ["key"], ["n"], how)
    assert collect_sorted(joined) == collect_sorted(df.join(lookup, "key", how))


def test_revision_outcomes_and_statistics_partitions_are_balanced(history):
    assert_partitions_balanced(revisions.revision_outcomes(history), CURVES * DAYS)
    assert_partitions_balanced(revisions.revision_statistics(history), CURVES)


def test_revision_risk_features_shuffle_by_curve_once(history, tmp_path, split_sizes):
    with recording_writes() as writes:
        assert (
            revision_risk(history, at_hour(0), str(tmp_path)).count() == CURVES * DAYS
        )
    plan = find_write_plan(writes, "/revision-features")
    assert plan.count("REPARTITION_BY_NUM") == plan.count("hashpartitioning") == 2
    assert split_sizes("/revision-risks") == {"4m"}


def test_history_audit_partitions_are_balanced(history):
    assert_partitions_balanced(
        find_history_defects(history).filter("defect = 'several_open'"), CURVES * DAYS
    )


def test_merge_shuffles_history_once(spark, history):
    merged = merged_history(
        materialize(history, "history"),
        materialize(deliveries(spark, (5.0, 1)), "deliveries"),
    )
    assert len(merged.collect()) == 2 * CURVES * DAYS
    final_plan = get_physical_plan(merged).split("== Initial Plan ==")[0]
    assert "Join" not in final_plan
    assert len(re.findall(r"- Exchange \(", final_plan)) == 1


@pytest.mark.parametrize("hot_rows", ["2", "20000"])
def test_merge_preserves_duplicates_of_unmatched_keys(spark, hot_rows):
    history = make_current_history(spark, [(1, DAY, 3.0, 4.0), (1, DAY, 6.0, 4.0)] * 2)
    with configured(spark, {HOT_KEY_SETTING: hot_rows}):
        merged = collect_sorted(
            merged_history(history, deliveries(spark, (5.0, 1))),
            "maturity_label",
            "yield_pct",
            "end_at",
        )
    assert merged == [
        ("3M", 4.0, at_hour(1)),
        ("3M", 5.0, None),
        ("6M", 4.0, None),
        ("6M", 4.0, None),
    ]


def test_refresh_uses_small_splits(spark, tmp_path, split_sizes):
    ledger = open_ledger(spark, str(tmp_path))
    schema = "curve_id bigint, date_text string, t_3_mo string, source_file string, file_modified_at timestamp"
    ledger.raw.append_rows(
        make_df(spark, schema, [(1, "03/06/2025", "4.0", "a", at_hour(0))])
    )
    ledger.refresh(DAY)
    assert (
        split_sizes("/raw")
        == split_sizes("/file_verdicts")
        == split_sizes("/metrics")
        == {"4m"}
    )
    assert collect_sorted(ledger.metrics.read(), "y_3m") == [(4.0,)]


def test_volatility_partitions_are_balanced(history):
    assert_partitions_balanced(
        series.smoothed_volatility(history).filter("volatility = 0"),
        CURVES * (DAYS - 1),
    )


def test_load_gate_routes_rows_without_salting(spark, tmp_path, split_sizes):
    gate = LoadGate(spark, str(tmp_path))
    with recording_writes() as writes:
        replay(gate, [deliveries(spark, (4.0, 1), (5.0, 2))])
    assert "_salt#" not in find_write_plan(writes, "/published") + find_write_plan(
        writes, "/held"
    )
    assert split_sizes("/published") == {"4m"}
    assert collect_sorted(gate.published.read(), "yield_pct") == [(4.0,), (5.0,)]


def test_log_write_and_compaction_use_small_splits(spark, tmp_path, split_sizes):
    store = HistoryStore(spark, str(tmp_path))
    store.apply(0, deliveries(spark, (4.0, 1), (4.0, 2), (4.0, 3)))
    store.compact(at_hour(9))
    assert split_sizes("/observation_log") == split_sizes("/compacted-log") == {"4m"}
    assert collect_sorted(store.log.read(), "source_file") == [("file-1",), ("file-3",)]


def test_streaming_history_maintenance_uses_small_splits(spark, tmp_path, split_sizes):
    replay(HistoryMaintenance(spark, str(tmp_path)), [deliveries(spark, (4.0, 1))])
    assert (
        split_sizes("/observation_log")
        == split_sizes("/history")
        == split_sizes("/rule_counts")
        == {"4m"}
    )


def test_upsert_staging_and_publishing_use_small_splits(spark, tmp_path, split_sizes):
    outcomes = upsert_observations(
        get_confirmed_table(spark, str(tmp_path)),
        deliveries(spark, (4.0, 1), (5.0, 2)),
        "first",
    )
    assert collect_sorted(outcomes, "yield_pct", "action") == [(5.0, "inserted")]
    assert split_sizes("/confirmed") == {"4m"}


def test_filter_publishable_avoids_shuffle_when_few_files_fail(spark):
    files = spark.range(20_000).selectExpr(
        "1L AS curve_id", "'file-' || id AS source_file", "int(id = 2) fatal_rows"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        publishable_df = filter_publishable(
            deliveries(spark, (4.0, 1), (5.0, 2)), materialize(files, "verdicts")
        )
        assert "hashpartitioning" not in get_physical_plan(publishable_df)
    assert collect_sorted(publishable_df, "yield_pct") == [(4.0,)]


def test_duplicates_are_counted_after_shuffle_in_balanced_partitions(history):
    duplicates = health.duplicate_keys(history)
    assert get_physical_plan(duplicates).index("hashpartitioning") < get_physical_plan(
        duplicates
    ).index("partial_count")
    assert_partitions_balanced(duplicates, CURVES * DAYS)


def test_suspect_quotes_partitions_are_balanced(history):
    assert_partitions_balanced(series.suspect_quotes(history), CURVES * DAYS)


def test_curve_days_partitions_are_balanced(history):
    assert_partitions_balanced(
        health.curve_days(history).filter("duplicate_keys = 1"), CURVES * DAYS
    )


def test_monthly_summary_partitions_are_balanced(history):
    assert_partitions_balanced(series.monthly_yield_summary(history), CURVES * 2)


def test_table_health_aggregates_only_after_shuffle(history):
    health_df = health.table_health(health.curve_days(history), DAY)
    assert get_physical_plan(health_df).index("hashpartitioning") < get_physical_plan(
        health_df
    ).index("partial_count")
    assert (
        collect_sorted(health_df, "row_count", "duplicate_keys")
        == [(2 * DAYS, DAYS)] * CURVES
    )
