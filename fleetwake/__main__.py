"""CLI entry point for ``python -m fleetwake`` and ``spark-submit``."""

import sys

from fleetwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
