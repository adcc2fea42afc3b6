"""Entry point for ``python -m millgauge`` and ``spark-submit``."""

from millgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
