"""Entry point for ``python -m pacemill`` and ``spark-submit``."""

import sys

from pacemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
