"""Entry point for ``python -m fareloom`` and for ``spark-submit``."""

import sys

from fareloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
