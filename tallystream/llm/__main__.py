"""CLI entry point for ``python -m tallystream.llm``."""

from tallystream.llm.jobs import main

if __name__ == "__main__":
    main()
