"""Tests that each job matches its SQL spec on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_results_equal, run_spec_query
from tutormart.jobs import JOBS
from tutormart.specs import has_spec

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since jobs on small tables are mostly idle."""
    input_dirs = {
        "realistic": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def assert_matches_spec(job: str, tables: str) -> None:
        assert_results_equal(
            JOBS[job](spark, input_dirs[tables]),
            run_spec_query(job, input_dirs[tables]),
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["tables"]): pool.submit(assert_matches_spec, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(comparisons, job, tables):
    comparisons[job, tables].result()
