"""Entry point for ``python -m fraudlake`` and ``spark-submit``."""

import sys

from fraudlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
