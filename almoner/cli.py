"""Command-line interface with one subcommand per job and options derived from each job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from almoner.changes.change import RefusedInput
from almoner.jobs import PACKAGES, find_jobs
from almoner.session import build_session
from almoner.sources.warehouse import VersionMismatchError, UnknownTableError

OPTION_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

OPTION_HELP = {
    "data_dir": "folder of the input: an export or a warehouse",
    "output_dir": "folder of the warehouse to publish to",
    "strict": "publish nothing if any input is refused",
    "as_of": "the moment taken as now (default: the clock)",
    "files_per_batch": "the most new files to take in one micro-batch",
    "poll_every": "keep running and look for new files at this interval, such as '1 minute'",
}


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="almoner", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(find_jobs(packages).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result-dir",
            help="write the result as Parquet to this new folder, not to the screen",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show (default: %(default)s)",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    num_rows = options.pop("show")
    try:
        result = job(build_session(), **options)
    except (
        RefusedInput,
        FileNotFoundError,
        VersionMismatchError,
        UnknownTableError,
        AnalysisException,
    ) as error:
        raise SystemExit(f"almoner: {error}") from error
    if result is None:
        return
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(num_rows, truncate=60)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if option_type is bool:
            subparser.add_argument(
                flag, action="store_true", help=OPTION_HELP.get(name)
            )
        elif parameter.default is parameter.empty or name == "output_dir":
            subparser.add_argument(
                flag, type=option_type, required=True, help=OPTION_HELP.get(name)
            )
        else:
            help_text = OPTION_HELP.get(name, "default: %(default)s")
            default = datetime.now() if name == "as_of" else parameter.default
            subparser.add_argument(
                flag,
                type=OPTION_PARSERS.get(option_type, option_type),
                default=default,
                help=help_text,
            )
