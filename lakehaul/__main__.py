"""CLI entry point. Run `python -m lakehaul` or pass this file to `spark-submit`."""

import sys

from lakehaul.cli import main

if __name__ == "__main__":
    sys.exit(main())
