"""CLI entry point for `python -m tunemill` and application file for `spark-submit`."""

import sys

from tunemill.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
