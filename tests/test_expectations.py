"""Tests for data quality rules with warn, drop and fail actions."""

import math

import pytest

from curveledger.domain import OBSERVATION_RULES
from curveledger.jobs.gates import quarantine
from curveledger.operators import expectations
from curveledger.operators.expectations import Rule, RuleViolation
from tests.builders import DAY, make_df, collect_sorted

RULES = [
    Rule("has_id", "id IS NOT NULL", "fail"),
    Rule("small", "n < 10", "drop"),
    Rule("it's even", "n % 2 = 0", "warn"),
]


@pytest.fixture
def rows(spark):
    return make_df(
        spark, "id int, n int", [(1, 2), (1, 2), (2, 3), (3, 11), (4, None), (None, 4)]
    )


def test_warn_rule_keeps_row_and_null_predicate_is_a_violation(rows):
    assert collect_sorted(expectations.filter_accepted(rows, RULES)) == [
        (1, 2),
        (1, 2),
        (2, 3),
    ]


def test_rejected_rows_list_failed_rules_and_most_severe_action(rows):
    assert collect_sorted(
        expectations.filter_rejected(rows, RULES), "id", "failed_rules", "action"
    ) == [
        (None, ["has_id"], "fail"),
        (3, ["small", "it's even"], "drop"),
        (4, ["small", "it's even"], "drop"),
    ]


def test_rule_counts_cover_all_input_rows(rows):
    assert collect_sorted(expectations.rule_counts(rows, RULES)) == [
        ("has_id", 5, 1),
        ("it's even", 3, 3),
        ("small", 4, 2),
    ]


def test_merged_group_summaries_match_overall_summary(rows):
    merged_df = expectations.merge_rule_summaries(
        expectations.summarize_rules(rows, RULES, ["id"]), RULES
    )
    assert merged_df.collect() == expectations.summarize_rules(rows, RULES).collect()


def test_enforce_rules_raises_on_fail_rule_and_otherwise_drops_rows(rows):
    with pytest.raises(RuleViolation) as exc_info:
        expectations.enforce_rules(rows, RULES)
    assert exc_info.value.failures == {"has_id": 1}
    assert expectations.enforce_rules(rows.dropna(subset=["id"]), RULES).count() == 3


def test_empty_rule_list_accepts_all_rows(rows):
    assert expectations.filter_accepted(rows, []).count() == 6
    assert expectations.filter_rejected(rows, []).count() == 0


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError):
        Rule("odd", "true", "ignore")


def test_yield_range_bounds_are_inclusive(spark):
    values = [-2.0, 25.0, -2.01, 25.01, None, math.nan, math.inf]
    schema = "curve_date date, maturity_months double, yield_pct double"
    observations_df = make_df(spark, schema, [(DAY, 3.0, value) for value in values])
    assert collect_sorted(
        expectations.filter_accepted(observations_df, OBSERVATION_RULES), "yield_pct"
    ) == [(-2.0,), (25.0,)]


def test_every_row_is_stored_as_either_accepted_or_quarantined(spark, rows, tmp_path):
    quarantined_df = quarantine(rows, RULES, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    assert collect_sorted(
        accepted_df.union(quarantined_df.select(rows.columns))
    ) == collect_sorted(rows)
    assert spark.read.parquet(f"{tmp_path}/rule_counts").count() == len(RULES)
