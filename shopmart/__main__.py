"""CLI entry point for `python -m shopmart` and spark-submit."""

from shopmart.cli import main

if __name__ == "__main__":
    main()
