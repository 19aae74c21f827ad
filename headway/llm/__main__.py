"""Command-line interface: ``python -m headway.llm <job> --input <folder> --output <folder>``."""

from headway.cli import main
from headway.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
