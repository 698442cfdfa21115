"""CLI entry point for ``python -m stageloom`` and ``spark-submit``."""

from stageloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
