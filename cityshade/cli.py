"""Command-line interface: `python -m cityshade JOB DATA_DIR [options]`."""

import argparse
import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cityshade import jobs
from cityshade.session import build_session

MAX_DISPLAY_ROWS = 25
MAX_COLUMN_WIDTH = 60

_CONVERTERS = {int: int, float: float, datetime.date: datetime.date.fromisoformat}


def find_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose first parameters are `spark, data_dir` in `modules` (default: `cityshade.jobs`)."""
    default_modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    )
    jobs_by_name = {}
    for module in modules or default_modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return jobs_by_name


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter after `data_dir`."""
    parser = argparse.ArgumentParser(
        prog="cityshade", description="Run a job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(*modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation is bool:
                kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                kwargs = {"type": _CONVERTERS.get(parameter.annotation, str)}
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(*modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)
