"""Entry point for `python -m sievemill` and `spark-submit`."""

import sys

from sievemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
