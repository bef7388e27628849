"""Run with `python -m tripyard`, or pass this file to spark-submit."""

import sys

from tripyard.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
