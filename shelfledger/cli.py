"""Command-line interface: ``shelfledger JOB --source FOLDER [options]``. Options are derived from job signatures."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path
from typing import Any

from shelfledger.jobs import JOBS, Job
from shelfledger.plans.planning.replenishment import StockingPolicy
from shelfledger.rules import Rules
from shelfledger.session import build_session
from shelfledger.streaming.runner import TriggerConfig

# Parameters of these dataclass types are expanded into one CLI option per field.
_OPTION_GROUPS = (TriggerConfig, StockingPolicy)
_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}
_AS_OF_HELP = (
    "the moment of the run in UTC, which is required here or as as_of in the rules file"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = JOBS[args.job]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, args)
        for parameter in _get_job_parameters(job)
    }
    if "as_of" in inspect.signature(job).parameters:
        job_kwargs["as_of"] = job_kwargs["rules"].as_of
    result_df = job(build_session(args.master), args.source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Stock and sales jobs for a chain of shops."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="the folder of tables or delivered files, or catalog:NAME",
        )
        subparser.add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters except the session, source and ``as_of``, which is supplied through the rules."""
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "as_of"
    ][2:]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "target":
        parser.add_argument(
            "--target", required=True, help="the folder that holds the written tables"
        )
    elif parameter.annotation is Rules:
        parser.add_argument(
            "--rules",
            type=Path,
            help="a JSON file of business rules that differ from the defaults",
        )
        parser.add_argument("--as-of", type=datetime.fromisoformat, help=_AS_OF_HELP)
    elif parameter.annotation is bool:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", action="store_true"
        )
    elif parameter.annotation in _OPTION_GROUPS:
        for field in fields(parameter.annotation):
            _add_value_option(parser, field.name, field.type, field.default)
    else:
        _add_value_option(
            parser, parameter.name, parameter.annotation, parameter.default
        )


def _add_value_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    is_required = default is inspect.Parameter.empty
    option_kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": "default: %(default)s"}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", type=_PARSERS[param_type], **option_kwargs
    )


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    param_type = parameter.annotation
    if param_type is Rules:
        settings = (
            json.loads(args.rules.read_text(encoding="utf-8")) if args.rules else {}
        )
        if not args.as_of and "as_of" not in settings:
            raise SystemExit(f"shelfledger {args.job}: missing --as-of, {_AS_OF_HELP}")
        rules = Rules.from_settings(settings)
        return replace(rules, as_of=args.as_of or rules.as_of)
    if param_type in _OPTION_GROUPS:
        return param_type(
            **{field.name: getattr(args, field.name) for field in fields(param_type)}
        )
    return getattr(args, parameter.name)
