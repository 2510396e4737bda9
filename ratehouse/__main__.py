import sys

from ratehouse.cli import main

sys.exit(main())
