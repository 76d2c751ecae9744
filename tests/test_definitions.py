"""Check that every job with a SQL definition exactly matches the DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareloom.definitions import defined_names
from fareloom.jobs import JOBS
from fareloom.plans.relations import LAYERS
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in defined_names()]
PUBLISHING_JOBS = ("warehouse_run", "build_warehouse", "publish_view", "publish_table")


@pytest.fixture(scope="module")
def results(request, spark, awkward_spark, realistic, hostile, empty):
    """Yield a future per selected case. Cases run concurrently, as one alone cannot use all cores."""
    job_args = {
        "realistic": (spark, realistic),
        "hostile": (awkward_spark, hostile),
        "empty": (spark, empty),
    }

    def run_job(name, data):
        options = {}
        if name in PUBLISHING_JOBS:
            options["namespaces"] = {
                layer: f"{name}_{data}_{layer}" for layer in LAYERS
            }
        return JOBS[name](*job_args[data], **options).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "hostile", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_its_definition(request, results, name, data):
    expected = run_reference_sql(name, request.getfixturevalue(data))
    assert expected.num_rows or data == "empty"
    assert_same_rows(results[name, data].result(), expected)
