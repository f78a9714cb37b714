"""Entry point for `python -m faremart` and `spark-submit faremart/__main__.py`."""

import sys

from faremart.cli import main

if __name__ == "__main__":
    sys.exit(main())
