"""Entry point for ``python -m placeloom`` and ``spark-submit``."""

import sys

from placeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
