"""CLI entry point for `python -m zonecast` and spark-submit."""

import sys

from zonecast.cli import main

sys.exit(main())
