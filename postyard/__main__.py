"""CLI entry point for ``python -m postyard`` and spark-submit."""

from postyard.cli import main

if __name__ == "__main__":
    main()
