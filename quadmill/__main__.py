"""Entry point for ``python -m quadmill`` and ``spark-submit``."""

from quadmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
