"""CLI entry point: `python -m bateia --help`."""

from bateia.cli import main

main()
