"""Tests that a hot key holding a third of all rows is detected and split across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    xxhash64,
)

from curveledger.operators.joins import (
    salted_join,
    full_outer_join_all,
    sum_tables_by_key,
)
from curveledger.operators.skew import HOT_KEY_SETTING, HotKeys
from curveledger.operators.timeline import Running, Timeline
from curveledger.operators.versions import build_versions
from curveledger.plans.curves import curve_comparison, curve_points, latest_curves
from curveledger.session import configured
from tests.builders import (
    DAY,
    make_current_history,
    make_df,
    get_physical_plan,
    collect_sorted,
)

NUM_ROWS = 180_000


@pytest.fixture
def skewed(spark):
    """Give key 0 every third row, each with a distinct value. Disable coalescing to measure partition sizes."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield spark.range(NUM_ROWS).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "timestamp_seconds(id * 9) AS at", "id"
        )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


def test_only_hot_key_uses_skew_plan(skewed):
    hot_keys = HotKeys.find(["key"], skewed)
    hot_df = hot_keys.apart(lambda df: df.filter("false"), lambda df: df, skewed)
    assert collect_sorted(hot_df.groupBy("key").count()) == [(0, NUM_ROWS // 3)]


def test_non_hot_keys_use_default_plan_when_many_keys_are_hot(spark):
    df = spark.range(60_005).selectExpr("IF(id < 5, -1 - id, id % 20000) AS key")
    with configured(spark, {HOT_KEY_SETTING: "3"}):
        hot_keys = HotKeys.find(["key"], df)
    assert (
        hot_keys.apart(
            lambda non_hot_df: non_hot_df, lambda hot_df: hot_df.filter("false"), df
        ).count()
        == 5
    )


@pytest.mark.parametrize("micros_apart", [9_000_000, 9_000, 1])
def test_build_versions_splits_hot_key_across_partitions(skewed, micros_apart):
    df = skewed.withColumn("at", timestamp_micros(col("id") * micros_apart))
    assert max_partition_fraction(build_versions(df, ["key"], "at", ["id"])) < 0.1


def test_hot_key_with_identical_timestamps_is_split(skewed):
    def add_running_count(df, timeline):
        return timeline.running(df, seen=Running.sum(lit(1)))

    result = Timeline(["key"], "at").apply(
        skewed.withColumn("at", timestamp_seconds(lit(0))), add_running_count
    )
    assert max_partition_fraction(result) < 0.1
    assert collect_sorted(result.filter("key = 0"), "seen") == [
        (n + 1,) for n in range(NUM_ROWS // 3)
    ]


def test_duplicate_points_are_partially_aggregated_before_shuffle(spark):
    history = make_current_history(
        spark, [(1, DAY, 3.0, 4.0)] * 1000 + [(1, DAY, 1.0, 5.0)]
    )
    assert collect_sorted(curve_points(history), "yields") == [([5.0] + [4.0] * 1000,)]
    plan = get_physical_plan(curve_points(history))
    assert (
        plan.index("partial_count")
        < plan.index("hashpartitioning")
        < plan.index("partial_collect_list")
    )


@pytest.mark.parametrize("plan", [latest_curves, curve_comparison])
def test_aqe_splits_skewed_join_on_hot_date(skewed, plan):
    point_exprs = ["3D AS maturity_months", "'3M' AS maturity_label", "id AS yield_pct"]
    current = skewed.selectExpr(
        "key AS curve_id",
        "date_from_unix_date(int(key % 7)) AS curve_date",
        *point_exprs,
    )
    size_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    # AQE's skew threshold is five times the median partition size, so the test needs enough partitions to reach it.
    settings = {f"spark.sql.adaptive.{name}": "64k" for name in size_keys} | {
        "spark.sql.shuffle.partitions": "64"
    }
    with configured(skewed.sparkSession, settings):
        result = plan(current).select(F.max(xxhash64("*")))
        result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_salted_join_splits_hot_key_across_partitions(skewed):
    lookup = make_df(skewed.sparkSession, "key bigint", [(-1,)])
    assert max_partition_fraction(skewed.join(lookup, "key", "left_anti")) > 1 / 3
    assert (
        max_partition_fraction(
            salted_join(skewed, lookup, ["key"], ["id"], "left_anti")
        )
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(
        spark,
        "key int, n int",
        [(key, n) for key in (1, 1, 2, 3, None) for n in (None, *range(20))],
    )
    lookup = make_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, None), (4, "c"), (None, "d")],
    )
    assert collect_sorted(
        salted_join(df, lookup, ["key"], ["n"], how)
    ) == collect_sorted(df.join(lookup, "key", how))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], ["id"], "full")


def test_tables_are_outer_joined_and_summed_by_key(spark):
    left = make_df(spark, "key int, a int", [(1, 5), (2, 6)])
    right = make_df(spark, "key int, b int", [(2, 7), (3, 8)])
    assert collect_sorted(full_outer_join_all(["key"], left, right)) == collect_sorted(
        left.join(right, "key", "full")
    )
    assert collect_sorted(sum_tables_by_key(["key"], left, left, right)) == [
        (1, 10, None),
        (2, 12, 7),
        (3, None, 8),
    ]
