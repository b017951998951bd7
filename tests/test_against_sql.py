"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.oracle import JOBS, REFERENCE_QUERIES, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, crowded, small_dir, odd_dir):
    """Run the selected cases in a thread pool, since single-threaded query planning dominates their runtime."""
    inputs = {"typical": (spark, small_dir), "odd": (crowded, odd_dir)}

    def run_job_and_reference(tables, name):
        session, data_dir = inputs[tables]
        return JOBS[name](session, data_dir).toArrow(), run_sql(
            data_dir, REFERENCE_QUERIES[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job_and_reference, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_job_matches_reference_query(results, tables, name):
    actual, expected = results[tables, name].result()
    assert_same_rows(actual, expected)
    assert expected.num_rows or tables == "typical"
