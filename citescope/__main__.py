"""Entry point for `python -m citescope` and `spark-submit`."""

import sys

from citescope.cli import main

if __name__ == "__main__":
    sys.exit(main())
