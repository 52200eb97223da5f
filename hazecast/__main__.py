"""CLI entry point for ``python -m hazecast`` and ``spark-submit``."""

import sys

from hazecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
