"""Entry point for running jobs with ``python -m coverlens`` or ``spark-submit``."""

from coverlens.cli import main

main()
