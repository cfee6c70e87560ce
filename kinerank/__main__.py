"""Entry point for ``python -m kinerank`` and ``spark-submit``."""

import sys

from kinerank.cli import main

if __name__ == "__main__":
    sys.exit(main())
