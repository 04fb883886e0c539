"""Test that every query with a SQL definition returns the same result as that definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from pagetide.catalog import get_named_queries
from pagetide.operators.ordering import SMALL_GROUP_SETTING
from pagetide.sql_definitions import has_sql_definition
from tests.support import (
    assert_rows_equal,
    get_column_types,
    run_sql_definition,
    get_physical_plan,
)

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Return futures of each selected query's rows and plan, run concurrently because small tables leave cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(runs, data_dir, name):
    (actual, plan), expected = runs[name].result(), run_sql_definition(data_dir, name)
    assert get_column_types(actual) == get_column_types(expected)
    assert len(expected) > 0
    assert_rows_equal(actual, expected)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name", ["gold_growth_month", "dashboard_derived_lag", "daily_concentration"]
)
def test_large_group_plan_matches_sql_definition(spark, setting, awkward, name):
    setting(SMALL_GROUP_SETTING, 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows_equal(QUERIES[name](spark, awkward), run_sql_definition(awkward, name))


def test_large_group_gold_matches_sql_definition_when_rank_limit_is_reached(
    spark, setting, sample
):
    setting(SMALL_GROUP_SETTING, 0)
    assert_rows_equal(
        QUERIES["gold_growth_month"](spark, sample),
        run_sql_definition(sample, "gold_growth_month"),
    )
