"""Entry point for ``python -m deedlens`` and for spark-submit."""

import sys

from deedlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
