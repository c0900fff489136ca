"""CLI entry point for ``python -m tallystream`` and spark-submit."""

from tallystream.cli import main

if __name__ == "__main__":
    main()
