import sys

from campaignlens.cli import main

sys.exit(main())
