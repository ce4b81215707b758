"""Run a job with ``python -m ordercast`` or ``spark-submit``."""

import sys

from ordercast.cli import main

sys.exit(main())
