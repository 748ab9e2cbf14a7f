"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from civiclake.jobs.catalog import get_all_jobs
from civiclake.quality.checks import FailedChecksError
from civiclake.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named on the command line, and show or save its result.

    If the job raises ``FailedChecksError``, print the failed checks and exit with status 1.
    """
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, result_dir, num_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    try:
        result_df = jobs[job_name](build_session(f"civiclake {job_name}"), **options)
    except FailedChecksError as error:
        raise SystemExit(f"Checks failed: {error}") from error
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="civiclake", description="Run one of the jobs below."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--result-dir", help="new folder to save the result in, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            hint = hints[parameter.name]
            option = f"--{parameter.name.replace('_', '-')}"
            if hint is bool:
                subparser.add_argument(option, action="store_true")
                continue
            is_list = typing.get_origin(hint) is Sequence
            subparser.add_argument(
                option,
                type=_get_arg_parser(typing.get_args(hint)[0] if is_list else hint),
                nargs="+" if is_list else None,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _get_arg_parser(hint: object) -> Callable[[str], object]:
    """Return the string parser for a type hint. Optional types parse "none" as None."""
    if isinstance(hint, types.UnionType):
        parse = _get_arg_parser(typing.get_args(hint)[0])
        return lambda text: None if text == "none" else parse(text)
    return _ARG_PARSERS.get(typing.get_origin(hint) or hint, hint)
