"""Entry point for ``python -m recordloom`` and ``spark-submit``."""

from recordloom.cli import main

main()
