"""CLI that exposes each job in ``halfstar.plans`` as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar import plans
from halfstar.session import build_session
from halfstar.sources.tables import write_table
from halfstar.sources.workspace import release_working_tables

Jobs = Mapping[str, Callable[..., DataFrame]]

MAX_DISPLAY_ROWS = 20

OPTION_TYPES = {int: int, float: float, float | None: float}
OPTION_HELP = {
    "data_dir": "folder of the Parquet tables",
    "out_dir": "folder for what the job stores",
    "inbox": "folder in which new files arrive",
    "model_dir": "folder of a stored model",
    "ratings_file": "text file, or folder of them, with user_id::movie_id::rating::ts lines",
    "movies_file": "text file, or folder of them, with movie_id::title::genres lines",
}


def get_public_functions(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions keyed by name, excluding imported functions."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_jobs() -> Jobs:
    """Discover the job modules and return their public functions keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if not module.name.endswith("_sql")
    ]
    return get_public_functions(*modules)


def build_parser(
    jobs: Jobs | None = None, program: str = "halfstar"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``find_jobs()``."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=OPTION_TYPES.get(parameter.annotation, str),
                nargs="+" if isinstance(parameter.default, tuple) else None,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP.get(parameter.name, "default: %(default)s"),
            )
        subparser.add_argument(
            "--result", help="store the returned table as Parquet at this path"
        )
        subparser.add_argument(
            "--show", type=int, default=MAX_DISPLAY_ROWS, help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs | None = None,
    program: str = "halfstar",
) -> None:
    """Run a job, show the first rows of its result and clean up its working tables."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job, result_path, display_rows = (
        options.pop(name) for name in ("job", "result", "show")
    )
    spark = build_session(
        settings=dict(item.split("=", 1) for item in options.pop("conf"))
    )
    try:
        result = job(spark, **options)
        if result_path:
            result = write_table(result, result_path)
        result.show(display_rows, truncate=60)
    finally:
        release_working_tables(spark)
