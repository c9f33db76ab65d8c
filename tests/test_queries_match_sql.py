"""Tests that each query with an exact SQL definition matches that SQL's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.catalog import QUERIES
from rollbook.quality.gates import QualityError
from rollbook.sql_definitions import list_definitions, render_definition
from tests.support import assert_matches_sql

CASES = [
    (name, dataset)
    for dataset in ("small_data", "awkward_data", "empty_data")
    for name in QUERIES
    if name in list_definitions()
    and (name, dataset) != ("transform_and_test_run", "empty_data")
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since one small job leaves most cores idle."""

    def assert_query_matches_sql(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), render_definition(name), data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(
            assert_query_matches_sql, name, request.getfixturevalue(dataset)
        )
        for name, dataset in (item.callspec.params["case"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(comparisons, case):
    comparisons[case].result()


def test_transform_rejects_empty_tables(spark, empty_data):
    with pytest.raises(QualityError, match="silver.dim_students has no rows"):
        QUERIES["transform_and_test_run"](spark, empty_data)
