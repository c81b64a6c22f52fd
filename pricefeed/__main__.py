import sys

from pricefeed.cli import main

sys.exit(main())
