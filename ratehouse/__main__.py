"""Entry point for ``python -m ratehouse`` and ``spark-submit``."""

import sys

from ratehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
