"""Entry point for `python -m dockstats` and spark-submit."""

from dockstats.cli import main

if __name__ == "__main__":
    main()
