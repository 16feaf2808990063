"""Build and query the fleet's data mart."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fleetmart.config import load_site
from fleetmart.errors import FleetmartError
from fleetmart.plans import etl
from fleetmart.plans.load import OnViolation
from fleetmart.plans.warehouses import create_statement
from fleetmart.session import start_session
from fleetmart.star.model import LOAD_ORDER

log = logging.getLogger(__name__)

_JOB_PACKAGES = (
    "plans",
    "star",
    "sources",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions by name. Each takes a SparkSession and a source data directory."""
    modules = [import_module(f"fleetmart.{package}.jobs") for package in _JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FleetmartError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "site", help="a TOML file that describes sources, staging and warehouse"
    )
    for stage in etl.Stage:
        run_parser.add_argument(
            f"--{stage}", action="append_const", const=stage, dest="stages"
        )
    run_parser.add_argument(
        "--validated", action="store_true", help="load only rows that pass the rules"
    )
    run_parser.add_argument(
        "--refresh", action="store_true", help="empty the warehouse before loading"
    )
    run_parser.add_argument(
        "--on-violation",
        type=OnViolation,
        choices=list(OnViolation),
        default=OnViolation.REPORT,
        help="what to do about rows that break a constraint of the warehouse",
    )
    add_command("resume", _resume).add_argument(
        "site", help="the TOML file of the stopped run"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the jobs command"
    )
    job_parser.add_argument("data_dir", help="a folder of source tables in Parquet")
    job_parser.add_argument(
        "--work-dir", help="where a job that stores tables keeps them"
    )
    job_parser.add_argument(
        "--output", help="a new folder for the result; by default it is previewed"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        type=_parameter,
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the job, in TOML, such as cutoff=2024-03-01",
    )

    add_command("jobs", _list_jobs)
    add_command("ddl", _print_ddl)
    return parser


def _parameter(text: str) -> tuple[str, object]:
    (parameter,) = tomllib.loads(text).items()
    return parameter


def _run(options: argparse.Namespace) -> None:
    """Run the selected stages (default: extract, transform and load)."""
    etl.run(
        load_site(start_session(), options.site),
        options.stages or (),
        validated=options.validated,
        refresh=options.refresh,
        on_violation=options.on_violation,
    )


def _resume(options: argparse.Namespace) -> None:
    """Resume the latest run from where it stopped."""
    etl.resume(load_site(start_session(), options.site))


def _job(options: argparse.Namespace) -> None:
    """Run one job on a folder of source tables."""
    job = discover_jobs()[options.name]
    job_kwargs = dict(options.set) | (
        {"work_dir": options.work_dir} if options.work_dir else {}
    )
    accepted_params = list(inspect.signature(job).parameters)[2:]
    for name in job_kwargs:
        if name not in accepted_params:
            raise FleetmartError(
                f"{options.name} takes no {name}; its parameters are {accepted_params}."
            )
    result_df = job(start_session(), options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs and what each does."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _print_ddl(_: argparse.Namespace) -> None:
    """Print the SQL that creates the warehouse tables."""
    for table in LOAD_ORDER:
        print(f"{create_statement(table)};")
