"""CLI entry point for ``python -m wearcast`` and ``spark-submit wearcast/__main__.py``."""

import sys

from wearcast.cli import main

sys.exit(main())
