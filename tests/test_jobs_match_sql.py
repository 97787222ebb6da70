"""Tests that every job with a fully specified result matches its reference SQL on sample, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from keyloom.jobs import JOBS
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, settings


def get_reference_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def test_only_jobs_without_fixed_results_lack_reference_sql():
    approximate_jobs = {name for name in JOBS if name.startswith(("approx_", "learn_"))}
    heuristic_jobs = {"propose_third_normal_form", "repair_address_dependencies"}
    jobs_with_arbitrary_ids = {"stream_normalize_sales", "stream_upsert_customers"}
    assert (
        set(JOBS) - set(JOBS_WITH_SQL)
        == approximate_jobs | heuristic_jobs | jobs_with_arbitrary_ids
    )


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare the selected jobs with their reference SQL, using a thread pool because small jobs mostly wait."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    with settings(
        spark, CLUSTER_LIKE_CONF if request.param == "messy_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, name) for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
