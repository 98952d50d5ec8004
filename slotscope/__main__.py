"""``python -m slotscope``: see ``slotscope.cli``."""

import sys

from slotscope.cli import main

sys.exit(main())
