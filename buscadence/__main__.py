import sys

from buscadence.cli import main

sys.exit(main())
