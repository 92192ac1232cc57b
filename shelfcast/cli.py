"""Command-line interface for running any query or job on an input directory."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from shelfcast import jobs, plans, streaming
from shelfcast.session import build_session
from shelfcast.sources import files
from shelfcast.sources.tables import write_table

log = logging.getLogger(__name__)


def discover_commands(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name.

    Searches all query and job modules by default.
    """
    modules = modules or [
        importlib.import_module(module_info.name)
        for package in (jobs, plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()
) -> None:
    """Run a command and print the first rows of its result."""
    commands = discover_commands(modules)
    parser = _build_parser(commands)
    args = parser.parse_args(arguments)
    command = commands[args.command]
    command_kwargs = dict(args.set)
    signature = inspect.signature(command)
    accepts_output_dir = "output_dir" in signature.parameters
    if accepts_output_dir and args.output_dir:
        command_kwargs["output_dir"] = args.output_dir
    try:
        signature.bind(None, args.data_dir, **command_kwargs)
    except TypeError as error:
        parser.error(f"{args.command}: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    start_time = time.monotonic()
    result = command(build_session(args.master), args.data_dir, **command_kwargs)
    if args.output_dir and not accepts_output_dir:
        result = write_table(result, files.join_path(args.output_dir, args.command))
    result.show(args.show, truncate=60)
    log.info("%s took %.1f s", args.command, time.monotonic() - start_time)


def _build_parser(
    commands: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir", help="folder or URI that holds the input tables"
    )
    common_parser.add_argument("--output-dir", help="folder or URI for the results")
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=JSON",
        help="a parameter",
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in sorted(commands.items()):
        description = inspect.getdoc(function)
        parameters = list(inspect.signature(function).parameters.values())[2:]
        parameter_names = ", ".join(
            parameter.name for parameter in parameters if parameter.name != "output_dir"
        )
        subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
            epilog=f"Parameters: {parameter_names or 'none'}.",
        )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
