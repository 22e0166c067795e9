"""CLI entry point for ``python -m ordermart`` and ``spark-submit``."""

from ordermart.cli import main

main()
