"""CLI entry point for ``python -m careroll`` and ``spark-submit``."""

import sys

from careroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
