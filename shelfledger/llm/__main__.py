"""The corpus jobs on the command line: ``python -m shelfledger.llm JOB SOURCE [TARGET]``."""

from shelfledger.cli import main
from shelfledger.jobs import discover_jobs
from shelfledger.llm import corpus_jobs

main(jobs=discover_jobs(corpus_jobs))
