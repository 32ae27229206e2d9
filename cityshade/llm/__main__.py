"""CLI entry point for the corpus jobs: `python -m cityshade.llm JOB DATA_DIR [options]`."""

from cityshade.cli import main
from cityshade.llm import jobs

main(modules=[jobs])
