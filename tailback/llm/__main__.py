"""Command-line interface for the corpus reports: ``python -m tailback.llm JOB --source FOLDER [options]``."""

from tailback.cli import main
from tailback.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
