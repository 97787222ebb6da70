"""Command-line interface: ``keyloom <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from keyloom.jobs import JOBS
from keyloom.session import build_session


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="keyloom", description="Run a ready-made job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, source_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(source_param.name, help="the folder to read")
        for param in option_params:
            arg_type = str if param.default is None else type(param.default)
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="N",
            help="without --save, print N result rows",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one job and print or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, n_rows, master = (
        options.pop(name) for name in ("job", "save", "show", "master")
    )
    result_df = jobs[job_name](build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)
