import sys

from ratioquant.cli import main

sys.exit(main())
