"""CLI entry point."""

from claimloom.cli import main

main()
