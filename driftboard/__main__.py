"""CLI entry point for ``python -m driftboard`` and ``spark-submit``."""

import sys

from driftboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
