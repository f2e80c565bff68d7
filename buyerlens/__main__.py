"""Entry point for ``python -m buyerlens`` and for ``spark-submit``."""

import sys

from buyerlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
