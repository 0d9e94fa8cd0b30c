import sys

from winledger.cli import main

sys.exit(main())
