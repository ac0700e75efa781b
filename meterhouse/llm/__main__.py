"""Entry point for `python -m meterhouse.llm`."""

import sys

from meterhouse.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
