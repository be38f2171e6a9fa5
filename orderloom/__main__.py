"""Run a job from the command line: ``python -m orderloom --help``."""

import sys

from orderloom.cli import main

sys.exit(main())
