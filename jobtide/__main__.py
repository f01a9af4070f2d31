"""CLI entry point for ``python -m jobtide`` and ``spark-submit``."""

from jobtide.cli import main

if __name__ == "__main__":
    main()
