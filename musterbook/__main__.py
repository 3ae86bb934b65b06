"""Entry point for ``python -m musterbook`` and spark-submit."""

import sys

from musterbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
