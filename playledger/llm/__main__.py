"""Run one step on a corpus: ``python -m playledger.llm STEP INPUT OUTPUT``."""

import sys

from playledger.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
