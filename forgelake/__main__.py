"""Entry point for ``python -m forgelake``. This file can also be passed to spark-submit."""

from forgelake.cli import main

if __name__ == "__main__":
    main()
