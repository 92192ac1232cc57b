"""CLI entry point for corpus queries: ``python -m shelfcast.llm COMMAND FOLDER``."""

from shelfcast.cli import main
from shelfcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
