"""Command-line interface: ``python -m feedgauge JOB DATA_DIR [options]``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from feedgauge.catalog import Job, discover_jobs
from feedgauge.session import build_session

# Required so that a scheduled run never falls back to the sample dates or a temporary directory.
_REQUIRED = {"run_date", "now", "target", "outbox", "output"}


def _get_type_parser(kind: type) -> Callable[[str], object]:
    if kind in (date, datetime):
        return kind.fromisoformat
    if issubclass(kind, tuple):
        return lambda text: kind(**json.loads(text))
    return kind


def _argument_kwargs(hint: object) -> dict[str, object]:
    if isinstance(hint, UnionType):
        hint = typing.get_args(hint)[0]
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(hint) is Sequence:
        return {"nargs": "+", "type": _get_type_parser(typing.get_args(hint)[0])}
    if typing.get_origin(hint) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": _get_type_parser(hint)}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        required = name in _REQUIRED
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
            **_argument_kwargs(hints[name]),
        )
    subparser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print so many rows",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="feedgauge", description="Product analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or print the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    job, save_to, n_rows = (arguments.pop(name) for name in ("job", "save_to", "show"))
    result = job(build_session(), **arguments)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(n_rows, truncate=60)
