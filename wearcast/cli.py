"""Command-line interface: ``wearcast <job> <data_dir> [options]`` runs a job and prints its result.

Options are generated from each job's keyword parameters, so ``wearcast <job> --help`` stays in sync
with the code.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from wearcast.catalog import JOBS
from wearcast.session import build_session
from wearcast.sources.outputs import MissingArtifactError


def _get_option_specs(function: Callable) -> dict[str, tuple[Any, Any]]:
    """Return the type and default of each optional parameter of a job or settings class."""
    type_hints = get_type_hints(function)
    parameters = inspect.signature(function).parameters.values()
    return {
        p.name: (type_hints[p.name], p.default)
        for p in parameters
        if p.default is not p.empty
    }


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, (option_type, default) in _get_option_specs(function).items():
        if dataclasses.is_dataclass(option_type):
            _add_options(parser, option_type)
            continue
        if option_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {
                "type": next(
                    (t for t in get_args(option_type) if t is not NoneType), option_type
                ),
                "nargs": "+" if get_origin(option_type) is tuple else None,
            }
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
        )


def _extract_options(args: argparse.Namespace, function: Callable) -> dict[str, Any]:
    return {
        name: (
            option_type(**_extract_options(args, option_type))
            if dataclasses.is_dataclass(option_type)
            else getattr(args, name)
        )
        for name, (option_type, _) in _get_option_specs(function).items()
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wearcast", description="Predictive-maintenance analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="how to sort them"
        )
        subparser.add_argument(
            "--save-result", metavar="PATH", help="save all rows as a new table"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wearcast").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), args.data_dir, **_extract_options(args, job))
    except (MissingArtifactError, ValueError) as error:
        print(f"wearcast: {error}", file=sys.stderr)
        return 1
    if args.save_result:
        result_df.write.parquet(args.save_result)
    else:
        ordered_df = result_df.orderBy(args.order_by) if args.order_by else result_df
        ordered_df.show(args.show, truncate=False)
    return 0
