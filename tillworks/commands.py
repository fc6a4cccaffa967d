"""Build CLI commands from functions that take a SparkSession, with one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from tillworks.session import build_session
from tillworks.sources.tables import publish_table

_OPTION_KINDS = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
}


def _read_key(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").rstrip("\r\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters of `function`, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = {"help": help_text, **_OPTION_KINDS.get(parameter.annotation, {})}
    if parameter.name == "signing_key":
        # Read the key from a file to keep it out of process lists and shell history.
        flag = "--key-file"
        kwargs.update(metavar="FILE", type=_read_key, required=True)
    elif parameter.default is parameter.empty:
        kwargs.update(required=True)
    elif parameter.default is not None:
        kwargs.update(
            default=parameter.default, help=f"{kwargs['help']} (default: %(default)s)"
        )
    parser.add_argument(flag, dest=parameter.name, **kwargs)


def _add_command(
    subparsers, name: str, function: Callable, option_help: Mapping[str, str]
) -> argparse.ArgumentParser:
    """Add a subcommand with one option per parameter of `function` and its docstring as help."""
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    for parameter in _get_parameters(function):
        _add_option(parser, parameter, option_help[parameter.name])
    return parser


def build_parser(
    program: str,
    description: str,
    named_queries: Mapping[str, Callable],
    jobs: Sequence[Callable],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and `query NAME` for each query."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.set_defaults(save_to=None)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in named_queries.items():
        _add_command(query_subparsers, name, function, option_help).add_argument(
            "--save-to", metavar="TABLE", help="publish the whole result there"
        )
    for job in jobs:
        _add_command(subparsers, job.__name__.replace("_", "-"), job, option_help)
    return parser


def run(args: argparse.Namespace) -> None:
    """Run a parsed command to completion."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    parameters = _get_parameters(args.function)
    kwargs = {parameter.name: getattr(args, parameter.name) for parameter in parameters}
    result = args.function(build_session(), **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if args.save_to:
        result = publish_table(result, args.save_to)
    if args.show:
        result.show(args.show, truncate=60)
