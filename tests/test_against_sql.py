"""Test every job with an exactly specified result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_sql
from wearcast.catalog import JOBS

FULL_DATA_FIXTURES = ["medium_data", "awkward_data"]
DEGENERATE_DATA_FIXTURES = ["bare_data", "empty_data"]


def _get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=FULL_DATA_FIXTURES + DEGENERATE_DATA_FIXTURES)
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(spark, request, tables):
    """Yield futures for the selected jobs, run concurrently because each leaves most cores idle."""
    data_dir = request.getfixturevalue(tables)
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_reference_sql(request, tables, results, name):
    expected = run_sql(request.getfixturevalue(tables), _get_reference_sql(name))
    assert expected.num_rows > 0 or tables in DEGENERATE_DATA_FIXTURES
    assert_same_rows(results[name].result(), expected)
