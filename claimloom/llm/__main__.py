"""Command-line entry point for the corpus jobs: `python -m claimloom.llm JOB TABLES [options]`."""

from collections.abc import Sequence

from claimloom import cli


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and save or preview its result."""
    cli.main(argv, packages=("llm",))


if __name__ == "__main__":
    main()
