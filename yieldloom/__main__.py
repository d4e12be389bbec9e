import sys

from yieldloom.cli import main

sys.exit(main())
