import sys

from ringtrace.cli import main

sys.exit(main())
