"""Run a job from the command line: ``python -m tablecontext JOB --tables FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tablecontext.plans import (
    callers,
    experiments,
    many_tasks,
    messages,
    prediction,
    preparation,
    quality,
    releases,
    streams,
    traffic,
    versions,
)
from tablecontext.predictors.methods import METHODS

_MODULES = (
    releases,
    versions,
    preparation,
    prediction,
    messages,
    callers,
    quality,
    experiments,
    many_tasks,
    traffic,
    streams,
)

_OPTION_HELP = {
    "store": "folder in which jobs keep tables for one another; default: a new one under spark.checkpoint.dir",
    "method": f"one of {', '.join(METHODS)}; default: %(default)s",
}


def jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _argument_options(default: object) -> dict:
    """Infer argparse options from a default value: integer, string, list of strings, or JSON for other tuples."""
    if not isinstance(default, tuple):
        return {"type": int if isinstance(default, int) else str}
    return (
        {"nargs": "+"}
        if default and isinstance(default[0], str)
        else {"type": json.loads, "metavar": "JSON"}
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablecontext", description="In-context prediction on tables and streams."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
            arg_options = _argument_options(parameter.default)
            subparser.add_argument(
                f"--{parameter.name}",
                default=parameter.default,
                help=help_text,
                **arg_options,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablecontext").setLevel(logging.INFO)
    result_df = job(
        SparkSession.builder.appName(f"tablecontext {job.__name__}").getOrCreate(),
        **options,
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=80)
