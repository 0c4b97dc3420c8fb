"""CLI entry point for ``python -m barhouse`` and ``spark-submit``."""

from barhouse.cli import main

if __name__ == "__main__":
    main()
