"""CLI entry point for ``python -m lakesmelt`` and ``spark-submit``."""

import sys

from lakesmelt.cli import main

if __name__ == "__main__":
    sys.exit(main())
