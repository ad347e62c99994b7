"""CLI entry point: ``python -m loadledger`` or ``spark-submit loadledger/__main__.py``."""

from loadledger.cli import main

if __name__ == "__main__":
    main()
