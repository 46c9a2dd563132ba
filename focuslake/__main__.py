import sys

from focuslake.cli import main

sys.exit(main())
