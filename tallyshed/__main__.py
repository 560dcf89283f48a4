"""Entry point for `python -m tallyshed` and for `spark-submit`."""

import sys

from tallyshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
