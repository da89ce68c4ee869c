"""CLI entry point for ``python -m sparkmine`` and ``spark-submit``."""

from sparkmine.cli import main

main()
