"""Command-line interface: ``python -m shelfweld JOB DATA_DIR [options]``.

Each job's options are generated from its function's optional parameters, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelfweld.plans import (
    batch_linking,
    catalog,
    cleaning,
    learning,
    link_quality,
    linking,
    loading,
    maintenance,
    profiling,
    ratings,
    rematching,
    tables,
)
from shelfweld.session import build_session
from shelfweld.sources.scratch import scratch_scope
from shelfweld.streaming import feeds

JOB_MODULES = (
    cleaning,
    loading,
    linking,
    batch_linking,
    rematching,
    link_quality,
    ratings,
    catalog,
    maintenance,
    tables,
    profiling,
    learning,
    feeds,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfweld", description="Run a job on the tables of a data folder, with Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--master",
            help="Spark master; by default the one that Spark is configured with",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to a new path, not the screen",
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = (
                typing.get_args(hints[parameter.name]) or [hints[parameter.name]]
            )[0]
            arg_options = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, master, output_path = (options.pop(name) for name in ("job", "master", "save"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfweld").setLevel(logging.INFO)
    spark = build_session(master)
    with scratch_scope():
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=40)
