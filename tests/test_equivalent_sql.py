"""Test that every deterministic job matches its equivalent SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowlens.catalog import all_jobs, get_equivalent_sql
from tests.support import assert_matches_sql

JOBS = {name: job for name, job in all_jobs().items() if get_equivalent_sql(job)}
# Names of the Spark session and data directory fixtures for each scenario.
SCENARIOS = {
    "sample": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "foreign": ("foreign_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def compare(name, session, data_dir):
    assert_matches_sql(
        JOBS[name](session, data_dir), get_equivalent_sql(JOBS[name]), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Yield futures for the selected comparisons, run concurrently because one alone leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["setting"]): pool.submit(
            compare,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["setting"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIOS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(comparisons, name, setting):
    comparisons[name, setting].result()
