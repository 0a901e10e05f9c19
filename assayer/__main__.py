"""CLI entry point. Run with ``python -m assayer`` or pass this file to ``spark-submit``."""

import sys

from assayer.cli import main

sys.exit(main())
