"""Entry point for `python -m spend_ledger` and `spark-submit`."""

import sys

from spend_ledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
