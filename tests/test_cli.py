"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from claimloom import cli
from tests.support import collect_sorted_rows


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in [["--help"], *([name, "--help"] for name in cli.jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
        assert "usage: claimloom" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.jobs() if f"`{name}`" not in readme] == []
