"""Check every query against its reference SQL and for plan operators that do not scale."""

from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple

import pyarrow as pa
import pytest

from curveledger.operators.skew import HOT_KEY_SETTING
from curveledger.queries import catalog, sql
from tests.builders import get_physical_plan, recording_writes
from tests.comparison import assert_matches_sql

QUERIES = catalog()
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def written():
    with recording_writes() as plans:
        yield plans


@pytest.fixture(scope="module")
def started_queries(request, spark, tables, written):
    """Run the queries for all selected tests in a thread pool, since each mostly waits on small Spark jobs."""

    def run_query(name, data):
        session = spark.newSession()
        if data == "odd":
            # Lower the threshold so the small tables have both hot and non-hot keys.
            session.conf.set(HOT_KEY_SETTING, "10")
        result = QUERIES[name](session, tables[data])
        return QueryResult(plan=get_physical_plan(result), rows=result.toArrow())

    selected = [
        test.callspec.params
        for test in request.session.items
        if "outcome" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys((p["name"], p["data"]) for p in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_queries, name, data):
    return started_queries[name, data].result()


def test_every_sql_statement_has_a_query():
    assert set(sql.names()) <= set(QUERIES)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_matches_sql(outcome, tables, name, data):
    assert assert_matches_sql(outcome.rows, sql.statement(name), tables[data]) > 0


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("data", ["odd"])
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(outcome, name, data):
    for operator in FORBIDDEN_OPERATORS:
        assert operator not in outcome.plan


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("data", ["odd"])
def test_plan_has_no_single_partition_exchange(outcome, name, data):
    assert "SinglePartition" not in outcome.plan


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(outcome, name, data):
    assert outcome.rows.num_rows == 0


@pytest.mark.parametrize("operator", [*FORBIDDEN_OPERATORS, "SinglePartition"])
def test_write_plans_avoid_unscalable_operators(started_queries, written, operator):
    wait(started_queries.values())
    matching_tables = {
        path.rpartition("/")[2] for path, plan in written if operator in plan
    }
    # The final rule_counts task receives only partial sums, and the manifest uses one task per batch of files.
    assert matching_tables <= (
        {"rule_counts", "manifest"} if operator == "SinglePartition" else set()
    )
