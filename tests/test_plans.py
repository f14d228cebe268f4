"""Tests for predicate pushdown, column pruning and shuffle counts in the main queries."""

import re

import pytest

from curveledger.queries import catalog
from tests.builders import get_physical_plan, recording_writes


@pytest.fixture
def plan(spark, tables, name):
    return get_physical_plan(catalog()[name](spark, tables["sample"]))


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("yields_as_of", ["LessThanOrEqual(start_at", "GreaterThan(end_at"]),
        (
            "metrics_as_of",
            [
                "LessThanOrEqual(file_modified_at",
                "In(maturity_months",
                "LessThanOrEqual(yield_pct",
            ],
        ),
        ("inversion_episodes", ["IsNull(end_at)", "In(maturity_months"]),
        (
            "expectation_results",
            ["EqualTo(event_type,flow_progress)", "IsNotNull(origin.update_id)"],
        ),
    ],
)
def test_filters_are_pushed_to_the_scan(plan, name, filters):
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert [expected for expected in filters if expected not in pushed_filters] == []


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("tenor_coverage", "yield_pct"),
        ("file_lineage", "t_10_yr"),
        ("update_status", "flow_name"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unneeded):
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert unneeded not in read_schema


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("yields_as_of", 0),
        ("typed_observations", 0),
        ("payload_audit", 0),
        ("header_collisions", 0),
        ("scd2_history", 1),
        ("history_integrity", 1),
        ("spread_history", 1),
        ("vintage_diff", 1),
        ("update_status", 1),
        ("metrics_as_of", 2),
        ("smoothed_volatility", 2),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


@pytest.mark.parametrize(
    ("name", "event_types"), [("expectation_results", 1), ("latest_update", 2)]
)
def test_each_event_is_validated_once_and_parsed_once(plan, name, event_types):
    assert plan.count("get_json_object(") == plan.count("from_json(") == event_types


def collect_plans(spark, tables, name):
    with recording_writes() as writes:
        result_plan = get_physical_plan(catalog()[name](spark, tables["odd"]))
    return "\n".join([result_plan, *(plan for _, plan in writes)])


def test_run_report_scans_each_large_table_twice(spark, tables):
    scanned = re.findall(
        r"Location: .*/(\w+)\.parquet", collect_plans(spark, tables, "run_report")
    )
    assert sorted(scanned) == [
        "job_runs",
        "run_events",
        "run_events",
        "yield_history",
        "yield_history",
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"), [("ingest_to_landing", 1), ("raw_ingest", 0)]
)
def test_payloads_are_shuffled_at_most_once(spark, tables, name, shuffles):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*payload#", collect_plans(session, tables, name)
            )
        )
        == shuffles
    )
