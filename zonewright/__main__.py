"""CLI entry point for `python -m zonewright` and `spark-submit`."""

from zonewright.cli import main

if __name__ == "__main__":
    main()
