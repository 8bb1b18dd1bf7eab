"""Entry point for ``python -m reelmine`` and ``spark-submit``."""

from reelmine.cli import main

main()
