"""Tests for the shared DataFrame helpers on skewed data, where one key has a third of the rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from curveledger.llm.components import connected_components
from curveledger.llm.frames import (
    BROADCAST_ROWS_CONF_KEY,
    join_on_id,
    with_group_rank,
    with_group_total,
    filter_by_ids,
)
from curveledger.session import configured
from tests.builders import make_df, get_physical_plan, collect_sorted
from tests.llm.corpora import with_colliding_columns

NUM_ROWS = 9000
SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    with configured(spark, SHUFFLE_SETTINGS):
        yield spark.range(NUM_ROWS, numPartitions=2).selectExpr(
            "IF(id % 3 = 0, -1, id % 1000) AS key", "id AS doc_id"
        )


def max_partition_fraction(df):
    return (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect())
        / NUM_ROWS
    )


def test_group_total_spreads_hot_key_across_partitions(skewed):
    totals_df = with_group_total(skewed, "key", lit(1), "total", ["doc_id"])
    assert collect_sorted(totals_df.groupBy("total").count()) == [
        (6, 6000),
        (3000, 3000),
    ]
    assert max_partition_fraction(totals_df) < 0.12


def test_group_rank_spreads_hot_key_and_is_independent_of_partitioning(skewed):
    ranked_df = with_group_rank(skewed, "key", "rank", ["doc_id"])
    ranked_rows = collect_sorted(ranked_df, "key", "rank", "doc_id")
    assert [rank for key, rank, _ in ranked_rows if key == -1] == list(range(3000))
    assert max_partition_fraction(ranked_df) < 0.12
    with configured(skewed.sparkSession, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            collect_sorted(
                with_group_rank(skewed, "key", "rank", ["doc_id"]),
                "key",
                "rank",
                "doc_id",
            )
            == ranked_rows
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_ids_are_broadcast_only_up_to_the_limit(skewed, limit, is_broadcast):
    with configured(skewed.sparkSession, {BROADCAST_ROWS_CONF_KEY: str(limit)}):
        filtered_df = filter_by_ids(skewed, skewed.filter("doc_id < 3"))
    assert (
        "BroadcastHashJoin LeftSemi" in get_physical_plan(filtered_df)
    ) == is_broadcast
    assert ("SortMergeJoin LeftSemi" in get_physical_plan(filtered_df)) != is_broadcast
    assert collect_sorted(filtered_df) == [(-1, 0), (1, 1), (2, 2)]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 5, 1000])
def test_join_on_id_matches_plain_join_at_any_broadcast_limit(spark, how, limit):
    ids = [None, None, 7, -(1 << 63), (1 << 63) - 1, *range(-500, 500)]
    input_df = with_colliding_columns(
        make_df(spark, "bits string, doc_id bigint", [("x", doc_id) for doc_id in ids])
    )
    lookup_df = make_df(
        spark,
        "doc_id int, seat int",
        [(None, 0), (7, 1), *[(n, 2) for n in range(-693, 700, 7)]],
    )
    with configured(spark, {BROADCAST_ROWS_CONF_KEY: str(limit)}):
        actual_df = join_on_id(input_df, lookup_df, lookup_df.count(), how)
    expected_df = input_df.join(
        lookup_df, input_df["doc_id"] == lookup_df["doc_id"], how
    ).drop(lookup_df["doc_id"])
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_join_above_broadcast_limit_shuffles_few_unmatched_rows(skewed, how):
    lookup_df = skewed.sparkSession.range(0, NUM_ROWS, 30).toDF("doc_id")
    with configured(skewed.sparkSession, {BROADCAST_ROWS_CONF_KEY: "60"}):
        joined_df = join_on_id(skewed, lookup_df, 300, how)
    assert len(joined_df.collect()) == (300 if how == "inner" else NUM_ROWS - 300)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)\)",
        get_physical_plan(joined_df),
    )
    assert 300 <= max(map(float, shuffle_row_counts)) < 450


def test_connected_components_of_long_paths_and_star_with_large_center_id(spark):
    shuffled_ids = random.Random(0).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((999, leaf) for leaf in range(100, 200)),
    ]
    components_df = connected_components(
        make_df(spark, "doc_id bigint, other_id bigint", [*edges, *edges[:5], (77, 77)])
    )
    members_by_root = {
        0: range(1, 61),
        100: [*range(101, 200), 999],
        1000: range(1001, 1060),
    }
    assert collect_sorted(components_df) == [
        (member, root)
        for root, members in members_by_root.items()
        for member in members
    ]
