"""Entry point for `python -m gatehouse` and spark-submit."""

import sys

from gatehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
