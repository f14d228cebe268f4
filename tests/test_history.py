"""Tests for building, reading and maintaining the version history."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curveledger.jobs import history as jobs
from curveledger.jobs import publish
from curveledger.operators.expectations import RuleViolation
from curveledger.operators.versions import build_versions, open_versions, versions_as_of
from curveledger.plans import history as plans
from curveledger.plans.observations import valid_observations
from curveledger.session import configured
from curveledger.sources.inputs import read_table
from curveledger.sources.layouts import CURVE_BUCKETS_SETTING
from curveledger.streaming.history import HistoryStore
from tests.builders import DAY, make_current_history, make_df, at_hour, collect_sorted

A, B = 4.20, 4.28


def deliveries(spark, *records):
    """Build valid observations for a single key from (yield, file hour, file name) tuples."""
    rows = [
        (1, DAY, 120.0, "10Y", yield_pct, file_name, at_hour(hour), at_hour(99))
        for yield_pct, hour, file_name in records
    ]
    return valid_observations(make_df(spark, "yield_observations", rows))


def spans(versions_df):
    return collect_sorted(versions_df, "start_at", "end_at", "yield_pct", "source_file")


def test_reloading_unchanged_value_adds_no_version(spark):
    versions_df = plans.build_yield_versions(
        deliveries(spark, (A, 1, "z"), (A, 2, "b"), (A, 2, "b"))
    )
    assert spans(versions_df) == [(at_hour(1), None, A, "b")]


def test_file_time_tie_is_broken_by_greatest_file_name(spark):
    assert spans(
        plans.build_yield_versions(deliveries(spark, (B, 1, "a"), (A, 1, "b")))
    ) == [(at_hour(1), None, A, "b")]


def test_invalid_observation_does_not_close_open_version(spark):
    versions_df = plans.build_yield_versions(
        deliveries(spark, (A, 1, "a"), (99.0, 2, "b"), (None, 3, "c"))
    )
    assert spans(versions_df) == [(at_hour(1), None, A, "a")]


@pytest.mark.parametrize(
    ("at", "believed"),
    [(12, []), (23, [(A,)]), (36, [(A,)]), (47, [(B,)]), (60, [(B,)])],
)
def test_versions_as_of_includes_start_and_excludes_end(spark, at, believed):
    versions_df = plans.build_yield_versions(
        deliveries(spark, (A, 23, "a"), (B, 47, "b"))
    )
    assert (
        collect_sorted(versions_as_of(versions_df, at_hour(at)), "yield_pct")
        == believed
    )


def test_build_versions_tracks_arbitrary_columns(spark):
    rows = [
        ("x", at_hour(1), 1, None),
        ("x", at_hour(2), 1, None),
        ("x", at_hour(3), 1, "new"),
        ("y", at_hour(1), None, None),
    ]
    prices_df = make_df(
        spark, "item string, seen timestamp, price int, note string", rows
    )
    versions_df = build_versions(prices_df, ["item"], "seen", ["price", "note"])
    assert versions_df.count() == 3
    assert collect_sorted(open_versions(versions_df), "item", "start_at") == [
        ("x", at_hour(3)),
        ("y", at_hour(1)),
    ]


def test_late_arriving_file_splits_existing_version(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.apply(
        0, deliveries(spark, (A, 1, "a"), (A, 2, "b"), (A, 4, "d"), (A, 5, "e"))
    )
    store.apply(1, deliveries(spark, (B, 3, "c")))
    expected = [
        (at_hour(1), at_hour(3), A, "b"),
        (at_hour(3), at_hour(4), B, "c"),
        (at_hour(4), None, A, "e"),
    ]
    assert spans(store.versions.read()) == expected


def test_new_row_rewrites_one_partition_using_stored_bucket_count(spark, tmp_path):
    with configured(spark, {CURVE_BUCKETS_SETTING: "7"}):
        store = HistoryStore(spark, str(tmp_path))
    days = (DAY, date(2024, 1, 2))
    rows = [
        (curve_id, day, 120.0, "10Y", A, "a", at_hour(1), at_hour(1))
        for curve_id in range(99)
        for day in days
    ]
    store.apply(0, make_df(spark, "yield_observations", rows))
    files_before = set(store.versions.read().inputFiles())
    HistoryStore(spark, str(tmp_path)).apply(1, deliveries(spark, (B, 2, "b")))
    assert (
        len(files_before),
        len(files_before - set(store.versions.read().inputFiles())),
    ) == (14, 1)
    assert store.versions.read().count() == len(rows) + 1


def test_updates_apply_after_log_compaction(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.apply(
        0, deliveries(spark, (A, 1, "a"), (A, 2, "b"), (A, 2, "b"), (A, 3, "c"))
    )
    store.apply(
        1, deliveries(spark, (A, 4, "d"), (A, 6, "f"), (B, 6, "e"), (A, 7, "g"))
    )
    for _ in range(2):
        store.compact(horizon=at_hour(5))
        assert collect_sorted(store.log.read(), "source_file") == [
            ("a",),
            ("d",),
            ("f",),
            ("g",),
        ]
    assert len(store.log.read().inputFiles()) == 1
    store.apply(2, deliveries(spark, (B, 5, "late")))
    expected = [
        (at_hour(1), at_hour(5), A, "d"),
        (at_hour(5), at_hour(6), B, "late"),
        (at_hour(6), None, A, "g"),
    ]
    assert spans(store.versions.read()) == expected


def test_compaction_raises_if_it_would_change_history(spark, tmp_path, monkeypatch):
    store = HistoryStore(spark, str(tmp_path))
    store.apply(0, deliveries(spark, (A, 1, "a"), (A, 2, "b")))
    monkeypatch.setattr(
        "curveledger.streaming.history.compacted_log",
        lambda log_df, _: log_df.filter("source_file = 'a'"),
    )
    with pytest.raises(RuntimeError, match="would change the history"):
        store.compact()
    assert store.log.read().count() == 2


@settings(max_examples=3)
@given(random=st.randoms(use_true_random=True))
def test_out_of_order_batches_match_single_batch_history(
    spark, tmp_path_factory, random
):
    def make_observation():
        day = random.choice([DAY, date(2024, 1, 2)])
        yield_pct = random.choice([A, A, A, B])
        return (
            random.randrange(150),
            day,
            3.0,
            "3M",
            yield_pct,
            random.choice("abc"),
            at_hour(random.randrange(8)),
            at_hour(99),
        )

    batches = [
        [make_observation() for _ in range(random.choice([0, 1, 900, 900, 900]))]
        for _ in range(4)
    ]
    store = HistoryStore(spark, str(tmp_path_factory.mktemp("history")))
    for batch_id in (0, 1, 1, 2, 3):
        store.apply(batch_id, make_df(spark, "yield_observations", batches[batch_id]))

    stored_df = store.versions.read()
    assert collect_sorted(stored_df) == collect_sorted(
        plans.build_yield_versions(
            make_df(spark, "yield_observations", sum(batches, []))
        )
    )
    assert plans.find_history_defects(stored_df).isEmpty()


def test_repair_removes_defects_and_is_idempotent(spark, tables, tmp_path):
    target = jobs.get_history_table(spark, str(tmp_path))
    jobs.repair(read_table(spark, tables["odd"], "yield_history"), target)
    assert plans.find_history_defects(target.read()).isEmpty()
    repaired_rows = collect_sorted(target.read())
    jobs.repair(target.read(), target)
    assert collect_sorted(target.read()) == repaired_rows


def test_repair_leaving_two_open_versions_is_not_published(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(plans, "repaired_history", lambda history_df: history_df)
    target = jobs.get_history_table(spark, str(tmp_path))
    with pytest.raises(RuleViolation):
        jobs.repair(
            make_current_history(spark, [(1, DAY, 3.0, A), (1, DAY, 3.0, B)]), target
        )
    assert target.read().isEmpty()


def test_merge_and_upsert_are_idempotent(spark, tables, tmp_path):
    existing_df, updates_df = (
        read_table(spark, tables["odd"], name)
        for name in ("yield_history", "yield_observations")
    )
    history_table = jobs.get_history_table(spark, str(tmp_path))
    confirmed_table = jobs.get_confirmed_table(spark, str(tmp_path))
    history_table.overwrite(existing_df)
    confirmed_table.overwrite(plans.confirmed_values(existing_df))
    results = []
    for attempt in ("first", "second"):
        jobs.merge_observations(history_table, updates_df, merge_id="same")
        outcomes_df = jobs.upsert_observations(
            confirmed_table, updates_df, upsert_id=attempt
        )
        results.append(
            (
                collect_sorted(history_table.read()),
                collect_sorted(confirmed_table.read()),
            )
        )
    assert results[0] == results[1]
    assert collect_sorted(outcomes_df.select("action").distinct()) == [("unchanged",)]


def test_rebuild_overwrites_history_and_current_values(spark, tables, tmp_path):
    jobs.get_history_table(spark, str(tmp_path)).overwrite(
        make_current_history(spark, [(404, date(1990, 1, 2), 3.0, A)])
    )
    history_df = jobs.rebuild_from_raw(
        read_table(spark, tables["odd"], "raw_yields"), str(tmp_path)
    )
    assert history_df.filter("curve_id = 404").isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/current").count()
        == open_versions(history_df).count()
        > 0
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/file_verdicts")
        .filter("fatal_rows > 0")
        .isEmpty()
    )


def test_publish_current_overwrites_previous_snapshot(spark, tmp_path):
    publish.publish_current(
        make_current_history(spark, [(1, date(2020, 1, 2), 3.0, A)]), str(tmp_path)
    )
    stored_df = publish.publish_current(
        make_current_history(spark, [(2, DAY, 3.0, B)]), str(tmp_path)
    )
    assert collect_sorted(stored_df, "curve_id", "yield_pct") == [(2, B)]


def test_read_date_range_prunes_month_partitions(spark, tmp_path):
    days = [
        date(2024, 11, 29),
        date(2024, 12, 2),
        date(2024, 12, 31),
        date(2025, 1, 2),
        date(2025, 2, 3),
    ]
    clustered = publish.cluster_history(
        make_current_history(spark, [(1, day, 3.0, A) for day in days]), str(tmp_path)
    )
    filtered_df = publish.read_date_range(
        clustered, date(2024, 12, 15), date(2025, 1, 15)
    )
    assert collect_sorted(filtered_df, "curve_date") == [(days[2],), (days[3],)]
    assert {path.split("/")[-2] for path in filtered_df.inputFiles()} == {
        "curve_month=202412",
        "curve_month=202501",
    }
