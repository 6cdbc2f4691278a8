"""Command-line interface: `python -m tillhouse COMMAND --data FOLDER [--out FOLDER] [parameters]`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Literal, get_args, get_origin

from tillhouse.commands import COMMANDS, Command
from tillhouse.session import build_session


class _CollectAssignments(argparse.Action):
    """Parses `NAME=VALUE ...` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def build_parser(commands: Mapping[str, Command] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or report, and an option for each of its parameters."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Jobs and reports for a web shop's data."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, command in commands.items():
        description = inspect.getdoc(command)
        summary = description.partition("\n")[0]
        _add_options(
            subcommands.add_parser(name, help=summary, description=description), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parser.add_argument(
        "--data",
        dest="data_dir",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="where the input tables are; of several folders, the first that has a table is used",
    )
    for parameter in list(inspect.signature(command).parameters.values())[2:]:
        if parameter.name == "out_dir":
            parser.add_argument(
                "--out",
                dest="out_dir",
                required=True,
                metavar="FOLDER",
                help="where to write",
            )
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_for(parameter)
            )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show", type=int, default=60, metavar="ROWS", help="rows to print otherwise"
    )


def _option_for(parameter: inspect.Parameter) -> dict[str, object]:
    if parameter.default is parameter.empty:
        option = {"required": True}
    else:
        option = {"default": parameter.default, "help": "default: %(default)s"}
    origin = get_origin(parameter.annotation)
    type_args = get_args(parameter.annotation)
    if origin is Literal:
        return option | {"choices": type_args}
    if origin is Sequence:
        return option | {"nargs": "+"}
    if origin is Mapping:
        return option | {
            "nargs": "+",
            "action": _CollectAssignments,
            "metavar": "NAME=VALUE",
        }
    return option | {"type": type_args[0] if type_args else parameter.annotation}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Command] = COMMANDS
) -> None:
    """Run one command, and print its result or write it as Parquet."""
    parser = build_parser(commands)
    parameters = vars(parser.parse_args(argv))
    name, result_path, max_rows = (
        parameters.pop(option) for option in ("command", "result", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = commands[name](build_session(f"tillhouse {name}"), **parameters)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"tillhouse {name}: {error}\n")
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(max_rows, truncate=False)
