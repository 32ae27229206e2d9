"""Entry point for `python -m cityshade` and `spark-submit`."""

from cityshade.cli import main

main()
