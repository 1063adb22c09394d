"""Command-line interface. Each function registered in ``commands`` is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from forgelake.cli.commands import COMMANDS
from forgelake.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result to ``--output`` as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    command, output_path, order_by, num_rows = map(
        options.pop, ("command", "output", "order_by", "show")
    )
    result = command(get_session(), **options)
    if result is None:
        return
    if order_by:
        result = result.sparkSession.sql(
            f"SELECT * FROM {{result}} ORDER BY {order_by}", result=result
        )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="forgelake", description="Load and query the lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(name, help=doc.partition("\n")[0], description=doc),
            command,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame | None]
) -> None:
    _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        is_required = parameter.default is parameter.empty
        required_or_default = (
            {"required": True} if is_required else {"default": parameter.default}
        )
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            nargs = {"nargs": "+"} if get_origin(annotation) is Sequence else {}
            parser.add_argument(
                flag,
                type=next(iter(get_args(annotation)), annotation),
                **nargs,
                **required_or_default,
            )
    parser.add_argument("--output", help="a new folder for the result")
    parser.add_argument(
        "--order-by",
        help="an SQL ordering of the result, such as 'events DESC NULLS LAST'",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="how many rows to print without --output"
    )
    parser.set_defaults(command=command)
