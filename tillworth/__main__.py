"""CLI entry point for ``python -m tillworth`` and ``spark-submit``."""

import sys

from tillworth.cli import main

if __name__ == "__main__":
    sys.exit(main())
