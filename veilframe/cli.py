"""Command-line interface: ``python -m veilframe <job> --tables <folder> [--<option> <value> ...]``.

Each job's options are generated from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from veilframe import plans
from veilframe.functions.noise import SEED_VARIABLE
from veilframe.runtime import resolve_output_folder
from veilframe.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def find_jobs() -> Jobs:
    """Return the jobs that the submodules of :mod:`veilframe.plans` export in ``__all__``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def _add_job_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    value_type = (typing.get_args(param.annotation) or [param.annotation])[0]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": value_type,
            "nargs": "*" if typing.get_origin(param.annotation) is tuple else None,
        }
    option = f"--{param.name.replace('_', '-')}"
    parser.add_argument(
        option, default=param.default, help=f"default: {param.default}", **kwargs
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the result of :func:`find_jobs`."""
    parser = argparse.ArgumentParser(
        prog="veilframe",
        description="Privacy-preserving analytics on Spark.",
        epilog=f"Noise is drawn from a fresh secret, unless the environment variable {SEED_VARIABLE} holds one.",
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        for param in inspect.signature(job).parameters.values():
            # A seed passed on the command line would be exposed in process listings and shell history.
            if param.kind is param.KEYWORD_ONLY and param.name != "seed":
                _add_job_option(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and write or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    input_folder = options.pop("tables")
    result_folder = options.pop("result")
    spark = build_session()
    if "output" in options:
        options["output"] = resolve_output_folder(spark, options["output"])
        print(f"Writing to {options['output']}")
    result_df = job(spark, input_folder, **options)
    if result_folder:
        result_df.write.parquet(result_folder)
    else:
        result_df.show(truncate=40)
