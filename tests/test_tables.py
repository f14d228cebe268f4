"""Tests for idempotent table writes, failure recovery, scratch folders and session helpers."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from curveledger.session import run_concurrently, configured, scratch_folder
from curveledger.sources.layouts import BY_DATE
from curveledger.sources.tables import BatchLog, Layout, PartitionedTable
from tests.builders import make_df, collect_sorted

SCHEMA = "curve_id bigint, curve_date date, n int"
OLD, NEW = date(2024, 5, 6), date(2025, 5, 6)


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA, BY_DATE)
    table.overwrite(make_df(spark, SCHEMA, [(1, OLD, 0), (1, NEW, 0)]))
    return table


def add_one(rows):
    return rows.withColumn("n", col("n") + 1)


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert (
        collect_sorted(
            PartitionedTable(spark, f"{tmp_path}/absent", SCHEMA, BY_DATE).read()
        )
        == []
    )


def test_rewrite_is_idempotent_and_affects_only_selected_partitions(table):
    for _ in range(2):
        table.rewrite("change", [2025], add_one)
    assert collect_sorted(table.read()) == [(1, OLD, 0), (1, NEW, 1)]


def test_rewritten_table_is_readable_as_plain_parquet(spark, table):
    table.rewrite("change", None, add_one)
    assert collect_sorted(spark.read.parquet(table.path), "curve_year", "n") == [
        (2024, 1),
        (2025, 1),
    ]


def test_retry_completes_partially_published_rewrite(table, monkeypatch):
    original_save = Layout.save

    def save_one_year_then_fail(layout, rows, path, **options):
        original_save(layout, rows.filter(col("curve_date") == OLD), path, **options)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Layout, "save", save_one_year_then_fail)
        table.rewrite("change", None, add_one)
    assert collect_sorted(table.read()) == [(1, OLD, 1), (1, NEW, 0)]
    table.rewrite("change", None, add_one)
    assert collect_sorted(table.read()) == [(1, OLD, 1), (1, NEW, 1)]


def test_change_can_be_reapplied_after_overwrite(spark, table):
    table.rewrite("change", None, add_one)
    table.overwrite(make_df(spark, SCHEMA, [(2, NEW, 10)]))
    table.rewrite("change", None, add_one)
    assert collect_sorted(table.read()) == [(2, NEW, 11)]


def test_upsert_matches_null_keys(spark, table):
    for change_id, n in enumerate([5, 6]):
        table.upsert(
            change_id,
            make_df(spark, SCHEMA, [(None, NEW, n), (1, NEW, n)]),
            ["curve_id", "curve_date"],
        )
    assert collect_sorted(table.read()) == [(None, NEW, 6), (1, OLD, 0), (1, NEW, 6)]


def test_batch_log_keeps_first_committed_attempt_per_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(0, spark.range(1))
    log.append(0, spark.range(50))
    spark.range(70, 80).write.parquet(f"{tmp_path}/batch_id=1")
    assert collect_sorted(log.read()) == [(0,)]
    log.append(1, spark.range(1, 2))
    assert collect_sorted(log.read()) == [(0,), (1,)]


def test_batch_log_rejects_batch_id_reset(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(3, spark.range(1))
    with pytest.raises(ValueError, match="checkpoint"):
        log.append(0, spark.range(1))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_configured_restores_settings(spark):
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "99",
            "spark.sql.files.maxRecordsPerFile": "7",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
