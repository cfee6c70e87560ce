"""Tests for every query against its SQL definition, on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kinerank.plans.batch import NoPatientsError
from kinerank.queries import QUERIES
from kinerank.queries.definitions import has_sql_definition
from tests.helpers import assert_same_rows, run_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
BATCH_QUERIES = [
    name for name in QUERIES if name.startswith(("run_batch", "publish_study"))
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected tests' queries concurrently, as planning time dominates on small tables."""

    def run_query(name, tables):
        return QUERIES[name](spark, tables).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in ((case["name"], case["folder"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["cohort_tables", "awkward_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(runs, request, name, folder):
    actual = runs[name, folder].result()
    expected = run_sql_definition(request.getfixturevalue(folder), name)
    if name == "condition_matrix" and folder == "awkward_tables":
        # The SQL hardcodes the standard catalog's columns; this catalog has fewer attributes.
        expected = expected.select(actual.column_names)
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["empty_tables"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in BATCH_QUERIES]
)
def test_empty_tables_return_no_rows(runs, name, folder):
    assert len(runs[name, folder].result()) == 0


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_without_patients_raises(spark, empty_tables, name):
    with pytest.raises(NoPatientsError):
        QUERIES[name](spark, empty_tables)
