"""Every job with an equivalent SQL query returns the same rows as that query on the sample extract."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from counterfoil.plans.catalog import get_all_jobs, load_equivalent_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if load_equivalent_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir):
    """Run the selected comparisons in a thread pool, since a single job leaves most cores idle on this small dataset."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            assert_matches_sql, spark, JOBS_WITH_SQL[name], sample_dir("sf0.01")
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(comparisons, name):
    assert comparisons[name].result(), "an empty result proves nothing"
