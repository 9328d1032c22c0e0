import sys

from showtally.cli import main

sys.exit(main())
