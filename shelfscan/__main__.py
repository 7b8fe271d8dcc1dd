"""Entry point for ``python -m shelfscan``. This file can also be passed to ``spark-submit``."""

from shelfscan.cli import main

main()
