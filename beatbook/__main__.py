import sys

from beatbook.cli import main

sys.exit(main())
