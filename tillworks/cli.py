"""Command-line interface. Each public function in the entry-point modules becomes a subcommand of the same name.

Required parameters become positional arguments and the rest become options. Dataclass parameters are
expanded into one option per field.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks.cafe import jobs as cafe_jobs
from tillworks.cafe import queries as cafe_queries
from tillworks.delivery import jobs as delivery_jobs
from tillworks.delivery import queries as delivery_queries
from tillworks.payroll import jobs as payroll_jobs
from tillworks.payroll import queries as payroll_queries
from tillworks.quality import checks
from tillworks.session import build_session
from tillworks.sources import upkeep
from tillworks.streaming import delivery as delivery_streams
from tillworks.streaming import payroll as payroll_streams

_ENTRY_POINT_MODULES = (
    cafe_jobs,
    cafe_queries,
    payroll_jobs,
    payroll_queries,
    payroll_streams,
    delivery_jobs,
    delivery_queries,
    delivery_streams,
    checks,
    upkeep,
)

Commands = dict[str, Callable[..., DataFrame]]


def discover_commands(*modules: types.ModuleType) -> Commands:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


COMMANDS = discover_commands(*_ENTRY_POINT_MODULES)


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> None:
    """Run a command, then print the first rows of its result or write the full result as Parquet."""
    args = build_parser(commands).parse_args(argv)
    command = commands[args.command]
    result = command(
        build_session(f"tillworks {args.command}"), **_build_kwargs(command, args)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def build_parser(commands: Commands = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Jobs and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, command)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="otherwise print this many rows (default: 20)",
        )
    return parser


def _iter_parameters(target: Callable[..., Any]) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter that can be set from the command line."""
    for parameter in inspect.signature(target, eval_str=True).parameters.values():
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type not in (SparkSession, DataFrame):
            yield parameter.name, param_type, parameter.default


def _add_arguments(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    for name, param_type, default in _iter_parameters(target):
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, **_get_argument_options(param_type))
        else:
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                default=default,
                help=f"default: {default}",
                **_get_argument_options(param_type),
            )


def _get_argument_options(kind: Any) -> dict[str, Any]:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(kind) is tuple:
        return {"nargs": "+", "type": typing.get_args(kind)[0]}
    return {"type": kind.fromisoformat if kind in (date, datetime) else kind}


def _build_kwargs(
    target: Callable[..., Any], given: argparse.Namespace
) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _iter_parameters(target):
        value = (
            param_type(**_build_kwargs(param_type, given))
            if dataclasses.is_dataclass(param_type)
            else getattr(given, name)
        )
        kwargs[name] = tuple(value) if isinstance(value, list) else value
    return kwargs
