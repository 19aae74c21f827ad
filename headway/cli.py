"""Command-line interface: ``python -m headway <job> --input <folder> --output <folder>``.

A job's keyword-only parameters become its CLI options, and its docstring becomes its help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from headway.catalog import JOBS, TABLE_JOBS
from headway.errors import HeadwayError
from headway.session import build_session
from headway.storage.results import overwrite_table


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one of ``jobs``. Return exit code 1 if it raises ``HeadwayError``, or 0 on success."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("headway").setLevel(logging.INFO)
    spark, job = build_session(), jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    try:
        result_df = job(spark, input_dir, **options)
        if output_dir is None:
            result_df.show(truncate=40)
        elif job not in TABLE_JOBS:
            overwrite_table(result_df, f"{output_dir}/{name}")
    except HeadwayError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="headway", description="Run one job on an input folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="where to store tables; without it, rows are shown"
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job, eval_str=True).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
