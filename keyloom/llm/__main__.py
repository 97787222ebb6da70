"""CLI entry point: ``python -m keyloom.llm <job> <data_dir> [options]``."""

from keyloom.cli import main
from keyloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
