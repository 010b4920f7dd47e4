"""CLI entry point for ``python -m kithdex`` and ``spark-submit``."""

import sys

from kithdex.cli import main

if __name__ == "__main__":
    sys.exit(main())
