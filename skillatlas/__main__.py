import sys

from skillatlas.cli import main

sys.exit(main())
