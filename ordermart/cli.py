"""Run any job from a shell or a scheduler. Job parameters are exposed as subcommand options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Sequence
from datetime import date, datetime

from ordermart.jobs import Job, find_jobs
from ordermart.operators.audits import AuditError
from ordermart.session import build_session
from ordermart.sources import SCHEMAS, SchemaError
from ordermart.sources.tables import resolve_source

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return 0 on success, or 1 if schema validation or an audit fails."""
    options = vars(build_parser().parse_args(argv))
    job, source_dir, overrides, output = (
        options.pop(name) for name in ("job", "source", "source_table", "output")
    )
    source = {
        name: resolve_source(source_dir, name) for name in SCHEMAS if source_dir
    } | dict(overrides)

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = job(build_session(), source, **options)
    except (AuditError, SchemaError) as error:
        print(f"{job.__name__} failed: {error}", file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="ordermart", description="Customer and order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            metavar="FOLDER",
            help="the folder that holds NAME.parquet for each table",
        )
        subparser.add_argument(
            "--source-table",
            action="append",
            default=[],
            type=_table_place,
            metavar="NAME=PLACE",
            help="read one table from this Parquet path or catalog name instead",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result here instead of showing it",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = hints[name]
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        kwargs = {"default": parameter.default, "help": f"default: {parameter.default}"}
        # Require these so a scheduled run cannot silently default to the wrong period or a temporary directory.
        if isinstance(parameter.default, date):
            kwargs = {"required": True, "help": "in ISO format"}
        elif name == "target":
            kwargs = {
                "required": True,
                "help": "the folder in which the job keeps its tables",
            }
        if typing.get_origin(param_type) is list:
            (param_type,), kwargs["nargs"] = typing.get_args(param_type), "+"
        if param_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            kwargs["type"] = _PARSERS.get(param_type, param_type)
        subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _table_place(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PLACE, where NAME is one of {', '.join(SCHEMAS)}"
        )
    return name, location
