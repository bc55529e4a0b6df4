"""CLI entry point for `python -m wardclock` and `spark-submit`."""

import sys

from wardclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
