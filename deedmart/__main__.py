"""Entry point for ``python -m deedmart`` and ``spark-submit``."""

from deedmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
