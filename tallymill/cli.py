"""Command-line interface. Each job is a subcommand that exposes its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import incremental, learning, records, stores, streams, word_count
from tallymill.plans import (
    elements,
    guitars,
    paging,
    players,
    progress,
    requests,
    single_file,
    text_statistics,
    word_counts,
)
from tallymill.session import build_session
from tallymill.sinks.tables import publish, read_published
from tallymill.workspace import scratch_scope


def _discover_entry_points(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules` whose first parameter is `spark`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


QUERIES = _discover_entry_points(
    word_counts,
    progress,
    single_file,
    text_statistics,
    elements,
    requests,
    guitars,
    players,
    paging,
)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a data directory."""
    if name not in QUERIES:
        raise SystemExit(f"unknown query {name!r}; choose from: {', '.join(QUERIES)}")
    return QUERIES[name](spark, data_dir)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that a job has published."""
    return read_published(spark, path)


COMMANDS = _discover_entry_points(
    word_count, incremental, stores, records, streams, learning
) | {
    "query": query,
    "read": read,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(_job=job)
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
        if hints["return"] is DataFrame:
            subparser.add_argument(
                "--publish-to", help="publish the result, instead of a preview"
            )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    if get_origin(hint) is Literal:
        type_kwargs = {"choices": get_args(hint)}
    elif get_origin(hint) is Callable:
        type_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    else:
        type_kwargs = {"type": int if int in (hint, *get_args(hint)) else str}
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=is_required,
        default=None if is_required else parameter.default,
        **type_kwargs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("_job")
    publish_to = options.pop("publish_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    with scratch_scope():
        result = job(build_session(), **options)
        if publish_to is not None:
            publish(result, publish_to)
        elif result is not None:
            result.show(truncate=60)
