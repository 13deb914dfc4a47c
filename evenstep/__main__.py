"""Entry point for ``python -m evenstep`` and ``spark-submit``."""

import sys

from evenstep.cli import main

if __name__ == "__main__":
    sys.exit(main())
