"""Check that every plan with a SQL definition returns the same rows as that SQL does in DuckDB."""

import pytest

from forecourt.cli import get_named_queries
from forecourt.plans import loading, sql, streams
from tests.support.compare import assert_matches_sql

PLANS = get_named_queries()
WRITER_MODULES = (loading.__name__, streams.__name__)
CASES = [(name, "awkward") for name in sql.names()] + [
    (name, "small_sample")
    for name in sql.names()
    if PLANS[name].__module__ not in WRITER_MODULES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, pool):
    """Start all selected cases concurrently, each in its own session to isolate temporary views."""

    def compare_with_sql(name, folder):
        assert_matches_sql(PLANS[name](spark.newSession(), folder), name, folder)

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params["case"] for item in selected_items]
    return {
        case: pool.submit(compare_with_sql, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_matches_sql_definition(comparisons, case):
    comparisons[case].result()
