"""Command-line interface: `python -m claimloom JOB TABLES [options]`.

Every public function in a package's `queries` module is a job, and its keyword-only parameters become CLI options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from claimloom.session import build_session

log = logging.getLogger(__name__)

PACKAGES = (
    "closing",
    "reconciliation",
    "worklists",
    "uploads",
    "sources",
    "payments",
    "scheduled_jobs",
    "journal",
    "quality",
    "turnaround",
    "streaming",
    "models",
)

# Help text for options shared across jobs. Job-specific options are documented in the job's docstring.
_SHARED_OPTIONS = {
    "output": "the folder with the changed tables and exports; without it, the input is read as given",
    "run_time": "the time to run as of, by default now; give the same again to restart a run",
    "cutoff": "the earliest modification time to look at, by default the job's usual lookback",
    "loose_text": "ignore case and trailing spaces in labels and network names",
    "folder": "read the files in this folder instead of the upload_file table",
    "routes": "the user and queue hosts of each environment",
    "batch_id": "take only this batch",
    "files_per_batch": "the most files to take in one micro-batch",
    "every": "keep running, with a micro-batch at this interval, such as '1 minute'",
    "train_before": "train on what came before this day, by default the first of the month",
}


def jobs(packages: Sequence[str] = PACKAGES) -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [import_module(f"claimloom.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="claimloom", description=import_module("claimloom").__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        subparser.description = description
        subparser.add_argument(
            "data_dir", metavar="TABLES", help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder as Parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_build_argument_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    if "run_time" in options:
        log.info(
            "Running %s with --run-time %s", job_name, options["run_time"].isoformat()
        )
    if options.get("output", "") is None:
        log.warning(
            "Without --output, the changes of earlier jobs are not seen, and nothing written is kept."
        )

    result = jobs(packages)[job_name](
        build_session(f"claimloom {job_name}"), data_dir, **options
    )
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    type_kwargs = _get_type_kwargs(parameter.annotation)
    if parameter.default is parameter.empty:
        return {**type_kwargs, "required": True}
    default = (
        datetime.now().replace(microsecond=0)
        if parameter.name == "run_time"
        else parameter.default
    )
    display_default = ",".join(default) if isinstance(default, tuple) else default
    fallback_help = (
        None if display_default in (None, "") else f"default: {display_default}"
    )
    return {
        **type_kwargs,
        "default": default,
        "help": _SHARED_OPTIONS.get(parameter.name, fallback_help),
    }


def _get_type_kwargs(annotation) -> dict:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (date, datetime):
        return {"type": annotation.fromisoformat}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is tuple:
        return {
            "type": lambda text: tuple(filter(None, text.split(","))),
            "metavar": "A,B,...",
        }
    if get_origin(annotation) is Mapping:
        return {
            "type": lambda path: _read_mapping(path, get_args(annotation)[1]),
            "metavar": "JSON_FILE",
        }
    return {"type": annotation}


def _read_mapping(path: str, value_type: type) -> dict:
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        key: value_type(**value) if isinstance(value, dict) else value_type(value)
        for key, value in entries.items()
    }
