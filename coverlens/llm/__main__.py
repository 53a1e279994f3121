"""CLI entry point for the corpus jobs: ``python -m coverlens.llm JOB FOLDER [options]``."""

from coverlens.cli import main
from coverlens.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
