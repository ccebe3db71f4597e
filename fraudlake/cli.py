"""CLI that exposes each public function in :mod:`fraudlake.commands` as a subcommand, with parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from types import NoneType

from fraudlake.commands import (
    LOCATION_HELP,
    OPTION_HELP,
    lake,
    models,
    get_public_functions,
    reports,
    streams,
)
from fraudlake.errors import FraudLakeError
from fraudlake.session import build_session
from fraudlake.storage import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommandLineApp:
    """A CLI built from functions that take a SparkSession and options. ``locations`` names the path options."""

    program: str
    description: str
    commands: Mapping[str, Callable]
    option_help: Mapping[str, str]
    locations: Collection[str]

    def run(self, argv: Sequence[str] | None = None) -> int:
        """Run one command. Return exit code 1 on a ``FraudLakeError`` so that a scheduler stops downstream tasks."""
        parser = self.parser()
        options = vars(parser.parse_args(argv))
        self._require_separate_locations(parser, options)
        name = options.pop("name")
        command = options.pop("command")
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(options.pop("log_level"))
        spark = build_session(f"{self.program} {name}")
        try:
            with scratch_scope(spark):
                command(spark, **options)
        except FraudLakeError as error:
            log.error("%s failed: %s", name, error)
            return 1
        return 0

    def parser(self) -> argparse.ArgumentParser:
        """Build the argument parser, with one subparser per command."""
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        parser.add_argument(
            "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
        )
        subparsers = parser.add_subparsers(
            dest="name", metavar="COMMAND", required=True
        )
        for name, command in self.commands.items():
            doc = inspect.getdoc(command)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc.splitlines()[0], description=doc
            )
            self._add_options(subparser, command)
        return parser

    def _require_separate_locations(
        self, parser: argparse.ArgumentParser, options: Mapping[str, str]
    ) -> None:
        """Reject identical or nested paths, since overwriting one would delete the other's data."""
        paths = {
            name: Path(os.path.abspath(options[name]))
            for name in self.locations
            if options.get(name)
        }
        for child, parent in permutations(paths, 2):
            if paths[child].is_relative_to(paths[parent]):
                parser.error(f"--{child} must lie outside --{parent}")

    def _add_options(self, parser: argparse.ArgumentParser, command: Callable) -> None:
        parser.set_defaults(command=command)
        _spark, *parameters = inspect.signature(
            command, eval_str=True
        ).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            show_default = not required and parameter.default not in (None, False, ())
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=self.option_help[parameter.name]
                + (" (default: %(default)s)" if show_default else ""),
                **_argparse_type_kwargs(parameter.annotation),
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a fraudlake command and return its exit code."""
    commands = get_public_functions(streams, lake, models, reports)
    app = CommandLineApp(
        "fraudlake",
        "Card-fraud analytics on Spark.",
        commands,
        OPTION_HELP,
        LOCATION_HELP,
    )
    return app.run(argv)


def _argparse_type_kwargs(annotation: type) -> dict:
    type_args = [arg for arg in typing.get_args(annotation) if arg is not NoneType]
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": type_args}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    if type_args:
        return _argparse_type_kwargs(type_args[0])
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
