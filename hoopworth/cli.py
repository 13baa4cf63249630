"""Run a job by name: ``python -m hoopworth JOB --data-dir FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from hoopworth.catalog import JOBS, LOOKUPS
from hoopworth.session import build_session
from hoopworth.streaming.runner import TriggerConfig


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS | LOOKUPS
) -> None:
    """Run the selected job, then write its result to ``--output`` or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    if "files_per_batch" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    if options.get("properties"):
        options["properties"] = dict(
            pair.split("=", 1) for pair in options["properties"]
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hoopworth").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoopworth", description="Basketball contract value on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    if name == "data_dir":
        parser.add_argument(flag, required=True, help="folder of the input tables")
    elif default is parameter.empty:
        parser.add_argument(flag, required=True, type=parameter.annotation)
    elif isinstance(default, TriggerConfig):
        parser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch
        )
        parser.add_argument(
            "--interval", help="keep running, and look for new files this often"
        )
    elif name == "properties":
        parser.add_argument(flag, nargs="+", metavar="NAME=VALUE")
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", type=type(default[0]), default=default)
    elif default is None:
        parser.add_argument(
            flag, type=int if int in get_args(parameter.annotation) else str
        )
    else:
        parser.add_argument(flag, type=type(default), default=default)
