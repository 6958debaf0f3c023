"""CLI entry point: run ``python -m cardsift``, or pass this file to ``spark-submit``."""

import sys

from cardsift.cli import main

sys.exit(main())
