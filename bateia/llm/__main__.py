"""Entry point for the corpus CLI: `python -m bateia.llm --help`."""

from bateia.llm.cli import main

main()
