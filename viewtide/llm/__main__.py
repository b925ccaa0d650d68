"""Command-line entry point for the corpus jobs: ``python -m viewtide.llm JOB DATA_DIR [options]``."""

from viewtide.cli import main
from viewtide.llm import queries

main(modules=[queries])
