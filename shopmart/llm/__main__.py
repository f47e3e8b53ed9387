"""CLI entry point for the cleaning steps and corpus reports: `python -m shopmart.llm --help`."""

from shopmart.cli import main
from shopmart.llm.commands import STEPS
from shopmart.llm.queries import REPORTS

if __name__ == "__main__":
    main(offered=(*STEPS, *REPORTS))
