"""CLI entry point for ``python -m tablekeeper`` and ``spark-submit``."""

import sys

from tablekeeper.cli import main

if __name__ == "__main__":
    sys.exit(main())
