"""Entry point for ``python -m loanmill`` and ``spark-submit``."""

import sys

from loanmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
