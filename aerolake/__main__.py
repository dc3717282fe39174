"""Entry point for ``python -m aerolake``; see :mod:`aerolake.cli`."""

import sys

from aerolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
