"""Verify that every query expressible in plain SQL matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.registry import all_queries
from playmart.scratch import materialize
from playmart.session import settings
from playmart.sql_definitions import definition_files, sql_definition
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    run_sql_definition,
    running_query,
    written_plans,
)

QUERIES = all_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in definition_files()]

# The load, audit and two main reports are also validated against realistic data.
CORE_QUERIES = [
    "run_etl",
    "run_source_audit",
    "load_event_log",
    "top_songs",
    "top_songs_by_gender",
]

# Maps each query with arbitrary surrogate keys to the SQL definition of its other columns.
SURROGATE_KEY_QUERIES = {
    "build_songplays": "facts",
    "merge_songplays_daily": "facts_with_first_delivery",
    "backfill_late_catalog": "backfilled_facts",
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_no_slow_operators(plans):
    assert [
        plan for plan in plans if any(operator in plan for operator in SLOW_OPERATORS)
    ] == []


@pytest.fixture(scope="module")
def plans():
    with written_plans() as captured_plans:
        yield captured_plans


def compare(spark, plans, data_dir, name):
    plan_offset = len(plans)
    running_query.set(name)
    result = QUERIES[name](spark, data_dir)
    if name in SURROGATE_KEY_QUERIES:
        ids = sorted(row.songplay_id for row in result.collect())
        existing_count = (
            len(run_sql_definition(data_dir, "facts"))
            if name.startswith("backfill")
            else 0
        )
        assert ids == [existing_count + i for i in range(1, len(ids) + 1)]
        result = result.drop("songplay_id")
    assert_matches_sql(
        result, data_dir, sql_definition(SURROGATE_KEY_QUERIES.get(name, name))
    )

    write_plans = [
        plan for query_name, plan in plans[plan_offset:] if query_name == name
    ]
    assert_no_slow_operators(
        [*write_plans, result._jdf.queryExecution().executedPlan().toString()]
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, plans, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with settings(spark, LARGE_SCALE_CONF), ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, spark, plans, awkward_dir, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", [*SQL_DEFINED_QUERIES, *SURROGATE_KEY_QUERIES])
def test_query_matches_sql_definition_on_edge_case_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_query_matches_sql_definition_on_typical_data(spark, plans, medium_dir, name):
    compare(spark, plans, medium_dir, name)


def test_micro_batch_plans_have_no_slow_operators(plans):
    assert_no_slow_operators(plan for _, plan in plans)


def test_detects_slow_operator_upstream_of_materialized_result(spark, plans):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    with pytest.raises(AssertionError):
        assert_no_slow_operators([plans.pop()[1]])
