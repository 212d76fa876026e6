import sys

from oddhours.cli import main

sys.exit(main())
