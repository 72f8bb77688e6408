"""CLI entry point for ``python -m flowlens`` and ``spark-submit``."""

from flowlens.cli import main

if __name__ == "__main__":
    main()
