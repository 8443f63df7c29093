"""Check that every job with reference SQL returns the same columns and rows as DuckDB."""

from functools import partial

import pytest

from shelfledger.jobs import JOBS
from shelfledger.session import run_concurrently
from tests.comparison import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_sql(spark, sample, awkward, empty, name):
    def check_job(source: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, source), source, get_reference_sql(JOBS[name])
        )

    run_concurrently(
        spark, [partial(check_job, source) for source in (sample, awkward, empty)]
    )
