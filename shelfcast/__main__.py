"""Entry point for ``python -m shelfcast`` and ``spark-submit``."""

import sys

from shelfcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
