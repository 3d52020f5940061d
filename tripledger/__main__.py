"""Entry point for `python -m tripledger` and `spark-submit`."""

import sys

from tripledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
