"""Command-line entry point for the corpus jobs: `python -m clinmart.llm JOB FOLDER [options]`."""

from clinmart.cli import main
from clinmart.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
