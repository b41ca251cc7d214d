"""CLI entry point: ``python -m aftertaste``."""

from aftertaste.cli import main

if __name__ == "__main__":
    main()
