import runpy

import pytest

from shelfledger.jobs import discover_jobs
from shelfledger.llm import corpus_jobs
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS = discover_jobs(corpus_jobs)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_sql(spark, sample, name):
    assert_matches_sql(JOBS[name](spark, sample), sample, get_reference_sql(JOBS[name]))


def test_cli_runs_job_with_options(spark, sample, tmp_path, monkeypatch):
    output = str(tmp_path / "shards")
    arguments = ["document_shards", sample, "--shards=3", "--output", output]
    monkeypatch.setattr("sys.argv", ["", *arguments])
    runpy.run_module("shelfledger.llm", run_name="__main__")
    assert spark.read.parquet(output).select("shard").distinct().count() == 3
