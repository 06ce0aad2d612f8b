"""CLI entry point for the corpus jobs: ``python -m hopweave.llm JOB DATA_DIR [options]``."""

from hopweave.cli import main
from hopweave.llm.jobs import JOBS

main(jobs=JOBS)
