"""CLI entry point for ``python -m tutormart`` and ``spark-submit``."""

import sys

from tutormart.cli import main

if __name__ == "__main__":
    sys.exit(main())
