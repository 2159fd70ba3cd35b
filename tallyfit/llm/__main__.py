"""CLI entry point for the corpus jobs: ``python -m tallyfit.llm <job> <arguments>``."""

from tallyfit import cli
from tallyfit.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.get_public_functions(jobs))
