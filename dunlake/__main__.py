"""Entry point for ``python -m dunlake`` and ``spark-submit``."""

from dunlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
