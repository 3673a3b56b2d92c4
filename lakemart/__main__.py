"""Entry point for ``python -m lakemart`` and for ``spark-submit``."""

import sys

from lakemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
