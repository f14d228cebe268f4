"""Tests for source mixing: hand-computed targets, sampling rates, and rounding."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, repeat, xxhash64

from curveledger.llm.frames import BROADCAST_ROWS_CONF_KEY
from curveledger.llm.mixing import (
    ROUNDING_POOL_SIZE,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from curveledger.session import configured
from tests.builders import make_df, get_physical_plan, collect_sorted
from tests.llm.corpora import assert_columns_preserved, with_colliding_columns

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build sources of 120,000, 40,000, 160,000 and 80,000 words with widely varying document lengths."""
    rng, rows = random.Random(0), []
    for source, remaining_words in {
        "B": 120_000,
        "a": 40_000,
        "é": 160_000,
        None: 80_000,
    }.items():
        while remaining_words:
            size = min(remaining_words, math.ceil(rng.lognormvariate(4.5, 1.3)))
            rows.append((len(rows), source, "w\t" * size))
            remaining_words -= size
    return make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def plan(corpus):
    return (
        plan_mix(corpus, cyclic_weights((5, 2, 1)), budget_share=1.5)
        .toPandas()
        .fillna({"source": "none"})
    )


def test_excess_budget_of_capped_sources_is_redistributed(plan):
    # Splitting 600,000 words 5:2:1:5 exceeds the caps of the second and fourth sources.
    # Splitting the remainder 5:1 then exceeds the cap of the first.
    assert plan.groupby("source").target.max().to_dict() == {
        "B": 240_000,
        "a": 80_000,
        "é": 120_000,
        "none": 160_000,
    }


def test_rates_are_exponentially_tilted_and_meet_the_target(plan):
    tilted = plan[plan.source == "é"]
    multipliers = (tilted.rate / (2 - tilted.rate)).map(math.log) / tilted["size"]
    assert multipliers.tolist() == pytest.approx([multipliers.iloc[0]] * len(tilted))
    assert (tilted.rate * tilted["size"]).sum() == pytest.approx(120_000, abs=1)


def test_rounded_copy_counts_stay_close_to_rates_and_targets(plan):
    assert ((plan.copies - plan.rate).abs() < 1).all()
    assert (plan.taken == plan.copies * plan["size"]).all() and plan.copies.max() == 2
    totals = plan.groupby("source").agg({"taken": "sum", "target": "max"})
    assert totals.taken.tolist() == pytest.approx(totals.target.tolist(), rel=0.002)


def test_plan_is_independent_of_partitioning(corpus, plan):
    rerun_df = plan_mix(
        corpus.repartition(5), cyclic_weights((5, 2, 1)), budget_share=1.5
    )
    assert collect_sorted(rerun_df, "doc_id", "copies") == sorted(
        zip(plan.doc_id, plan.copies)
    )


def test_targets_near_both_bounds_are_reached(corpus):
    totals_df = (
        plan_mix(corpus, named_weights({"B": 1, None: 79}), budget_share=0.4)
        .groupBy("source")
        .sum("taken")
    )
    assert dict(collect_sorted(totals_df)) == {
        "B": pytest.approx(2000, 0.03),
        None: pytest.approx(158_000, 0.002),
        "a": 0,
        "é": 0,
    }


def test_source_larger_than_rounding_pool_meets_target_without_shuffling_text(spark):
    size = (pmod(xxhash64("id"), lit(40)) + 1).cast("int")
    columns = {
        "doc_id": col("id"),
        "source": lit("a"),
        "text": repeat(lit("w "), size),
        "words": size,
    }
    input_df = spark.range(60 * ROUNDING_POOL_SIZE).withColumns(columns)
    with configured(
        spark,
        {
            BROADCAST_ROWS_CONF_KEY: str(2 * ROUNDING_POOL_SIZE),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        mixed_df = mix_sources(input_df, cyclic_weights((1,)), budget_share=1.5)
        assert "hashpartitioning" not in get_physical_plan(mixed_df)
        [(output_words,)], [(input_words,)] = collect_sorted(
            mixed_df.agg(F.sum("words"))
        ), collect_sorted(input_df.agg(F.sum("words")))
    assert output_words == pytest.approx(1.5 * input_words, abs=1)


def test_copy_counts_match_plan_with_broadcast_disabled(spark, corpus, plan):
    with configured(
        spark,
        {BROADCAST_ROWS_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        mixed_df = mix_sources(corpus, cyclic_weights((5, 2, 1)), budget_share=1.5)
        assert "Broadcast" not in get_physical_plan(mixed_df)
        assert collect_sorted(mixed_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(plan.doc_id.repeat(plan.copies))
        ]


def test_large_document_is_rounded_so_small_documents_can_offset_the_error(spark):
    # The large document's rate is near 1.7, but a second copy would overshoot by 3,000 words,
    # and no other document may be dropped.
    rows = [(0, "a", "w " * 10_000), *[(n, "a", "w " * 20) for n in range(1, 501)]]
    plan_df = plan_mix(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows),
        cyclic_weights((1,)),
        budget_share=1.35,
    )
    sampled_words = dict(collect_sorted(plan_df, "doc_id", "taken"))
    assert (sampled_words[0], sum(sampled_words.values())) == (10_000, 27_000)


def test_budget_is_allocated_across_high_cardinality_sources(spark):
    columns = {
        "doc_id": col("id"),
        "source": col("id").cast("string"),
        "text": lit("a b c d e f"),
    }
    plan_df = plan_mix(
        spark.range(150_000).withColumns(columns),
        cyclic_weights((5, 2, 1)),
        budget_share=1.5,
    )
    targets_df = plan_df.groupBy(F.round("target", 6).alias("target"), "taken").count()
    assert collect_sorted(targets_df) == [
        (5, 6, 50_000),
        (10, 12, 50_000),
        (12, 12, 50_000),
    ]


def test_edge_case_rows_are_replicated_with_all_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, None, "x " * 90_000),
        (2, "a", None),
        (3, "b", ""),
    ]
    input_df = with_colliding_columns(make_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows))
    uniform_weights = named_weights({}, default=1)
    mixed_df = mix_sources(input_df, uniform_weights, budget_share=9, max_copies=3)
    assert (
        collect_sorted(mixed_df, "doc_id", "source", "text")
        == [rows[3]] * 3 + [rows[0]] * 6 + [rows[2]] * 3
    )
    assert_columns_preserved(mixed_df, input_df)
    plan_rows = collect_sorted(
        plan_mix(input_df, uniform_weights, budget_share=9, max_copies=3),
        "doc_id",
        "taken",
    )
    assert plan_rows == [(None, 270_000), (1, 3), (1, 6), (1, 6), (2, 0), (3, 0)]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(
        make_df(spark, SOURCE_DOCUMENTS_SCHEMA, []), cyclic_weights((1,))
    ).isEmpty()
