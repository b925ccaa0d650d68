"""Entry point for ``python -m viewtide`` and ``spark-submit``."""

from viewtide.cli import main

main()
