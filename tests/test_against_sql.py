"""Compare each query that has a SQL equivalent against DuckDB, and check that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_result, run_sql
from tests.session_settings import NON_DEFAULT_CONF, SMALL_SLICE_CONF
from tillstream.catalog import QUERIES
from tillstream.session import overridden

CONF_BY_DATASET = {
    "small_dir": {},
    "odd_dir": SMALL_SLICE_CONF | NON_DEFAULT_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future. Queries run concurrently because small ones leave most cores idle."""
    data_dirs = {tables: request.getfixturevalue(tables) for tables in CONF_BY_DATASET}

    def run_query(name, tables):
        session = spark.newSession()
        with overridden(session, CONF_BY_DATASET[tables]):
            return QUERIES[name].run(session, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
@pytest.mark.parametrize("tables", CONF_BY_DATASET)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), QUERIES[name].sql)
    assert_same_result(results[name, tables].result(), expected)
    if tables == "odd_dir":
        assert expected.num_rows > 0


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == (
        168 if name == "hourly_volume_forecast" else 0
    )
