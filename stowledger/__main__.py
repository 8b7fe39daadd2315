import sys

from stowledger.cli import main

sys.exit(main())
