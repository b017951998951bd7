"""Run a job from the command line: ``python -m sparkmon JOB DATA_DIR [options]``.

Job parameters are exposed as options. Config options, such as ``--thresholds``, take a JSON object
with the fields to override, and ``--contract`` takes the path to a JSON contract file.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from types import UnionType

from pyspark.sql import SparkSession

from sparkmon.catalog import jobs
from sparkmon.contract import Contract
from sparkmon.operators.scoring import ModelNotFoundError
from sparkmon.session import build_session, scratch_scope
from sparkmon.sources.census import RawDataError
from sparkmon.sources.registry import ModelRegistry, RegistryError

# Maps each registry command to the argparse nargs of its version argument.
_REGISTRY_COMMANDS = {"promote": None, "roll_back": "?"}


def _get_option_parser(annotation: type) -> Callable[[str], object]:
    """Return a function that parses an option string into the annotated type."""
    option_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )

    def contract(path: str) -> Contract:
        return Contract.from_json(Path(path).read_text())

    def settings(text: str) -> object:
        try:
            return option_type(**json.loads(text))
        except TypeError as error:
            field_names = [field.name for field in dataclasses.fields(option_type)]
            raise argparse.ArgumentTypeError(
                f"expected a JSON object with some of {field_names}"
            ) from error

    if dataclasses.is_dataclass(option_type):
        return contract if option_type is Contract else settings
    return {datetime: datetime.fromisoformat, dict: json.loads}.get(
        typing.get_origin(option_type) or option_type, option_type
    )


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    command.add_argument("data_dir", help="the folder of the input tables")
    command.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    annotations = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        is_flag = annotations[name] is bool
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if is_flag
            else {"type": _get_option_parser(annotations[name])}
        )
        if name == "out_dir":
            kwargs |= {
                "required": True,
                "help": "the folder in which the job keeps its output and resumes",
            }
        elif name == "as_of":
            kwargs |= {"default": datetime.now(UTC), "help": "default: now"}
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        command.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmon", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler)
        return subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )

    for name, job in jobs().items():
        _add_options(add_command(name, job), job)
    for name, version_nargs in _REGISTRY_COMMANDS.items():
        command = add_command(name, getattr(ModelRegistry, name))
        command.add_argument("registry_dir")
        command.add_argument("model_name")
        command.add_argument("version", nargs=version_nargs)
    return parser


def _run_command(spark: SparkSession, command: str, options: dict) -> None:
    if command in _REGISTRY_COMMANDS:
        registry = ModelRegistry(spark, options.pop("registry_dir"))
        print(f"version {getattr(registry, command)(**options)} is in production")
        return
    output_path = options.pop("result")
    result = jobs()[command](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a data, model or configuration error."""
    options = vars(_build_parser().parse_args(argv))
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            _run_command(spark, options.pop("command"), options)
    except (ValueError, RawDataError, RegistryError, ModelNotFoundError) as error:
        print(f"sparkmon: {error}", file=sys.stderr)
        return 1
    return 0
