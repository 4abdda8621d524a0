import sys

from quarterwatch.cli import main

sys.exit(main())
