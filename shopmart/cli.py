"""Command-line interface. Arguments and help come from each command's signature and docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from shopmart.commands import OPERATIONS, discover_shop_queries
from shopmart.runtime.session import build_session

DEFAULT_SHOW_ROWS = 20

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_argument_options(type_hint: type) -> dict:
    origin = get_origin(type_hint)
    type_args = get_args(type_hint)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if type_hint is bool:
        return {"action": "store_true"}
    return {"type": _CONVERTERS.get(type_hint, type_hint)}


def _configure_command_parser(
    parser: argparse.ArgumentParser, command: Callable
) -> None:
    type_hints = get_type_hints(command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        options = _get_argument_options(type_hints[parameter.name])
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )
    if type_hints["return"] is not type(None):
        parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    parser.set_defaults(command=command)


def build_parser(offered: Sequence[Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the given commands, by default all shop operations, reports and jobs."""
    parser = argparse.ArgumentParser(
        prog="shopmart", description="Run a report or job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in offered or (*OPERATIONS, *discover_shop_queries()):
        docstring = inspect.getdoc(command)
        summary = docstring.splitlines()[0]
        _configure_command_parser(
            subparsers.add_parser(
                command.__name__, help=summary, description=docstring
            ),
            command,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Sequence[Callable] | None = None,
) -> None:
    """Run one command, and write its result to `--output` or show its first rows."""
    arguments = vars(build_parser(offered).parse_args(argv))
    command = arguments.pop("command")
    output_path = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopmart").setLevel(logging.INFO)
    result = command(
        spark or build_session(f"shopmart {command.__name__}"), **arguments
    )
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(DEFAULT_SHOW_ROWS)
