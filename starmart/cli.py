"""Command-line interface: `python -m starmart <job> --source <folder> [options]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.calendars import Calendar
from starmart.session import get_session
from starmart.sources.extracts import Extracts, Sources, read_parquet, read_table
from starmart.sources.warehouse import Warehouse

JOB_PACKAGES = (
    "plans",
    "maintenance",
    "streaming",
    "quality",
    "reports",
    "approx",
    "models",
)

Job = Callable[..., DataFrame]


def calendar_span(text: str) -> Calendar:
    """Parse a date range such as `1992-01-01..1998-12-31` into a Calendar."""
    start, end = text.split("..")
    return Calendar(date.fromisoformat(start), date.fromisoformat(end))


# argparse settings by type annotation. Job parameters of other types keep their defaults.
OPTIONS = {
    "str": {},
    "str | None": {},
    "Extracts": {},
    "StarSource": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Calendar": {"type": calendar_span, "metavar": "START..END"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "*"},
}


def find_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return all jobs by name. A job is a public `(spark, source, ...) -> DataFrame` function."""
    jobs = {}
    for name in packages:
        package = importlib.import_module(f"starmart.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation == "DataFrame"


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Run a warehouse job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    for name, method in (
        ("release", Warehouse.release),
        ("unused", Warehouse.unused_folders),
    ):
        subparser = subparsers.add_parser(name, help=inspect.getdoc(method))
        subparser.add_argument("--target", required=True)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if parameter.annotation in OPTIONS:
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
                **OPTIONS[parameter.annotation],
            )
    if parameters["source"].annotation != "str":
        parser.add_argument(
            "--catalog", action="store_true", help="the source is a namespace"
        )
        parser.add_argument(
            "--tpch", action="store_true", help="the source has TPC-H's names"
        )
    parser.add_argument("--output", help="write the result to this new Parquet folder")


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    jobs = find_jobs(packages)
    options = vars(build_parser(jobs).parse_args(argv))
    command = options.pop("command")
    spark = get_session(f"starmart {command}")
    if command == "release":
        Warehouse(spark, **options).release()
    elif command == "unused":
        for folder in Warehouse(spark, **options).unused_folders():
            print(folder)
    else:
        _run(spark, jobs[command], **options)


def _run(
    spark: SparkSession,
    job: Job,
    source: Extracts,
    output: str | None,
    catalog: bool = False,
    tpch: bool = False,
    **job_kwargs: object,
) -> None:
    if catalog or tpch:
        reader = partial(read_table if catalog else read_parquet, spark, source)
        source = Sources.from_tpch(spark, reader) if tpch else Sources(spark, reader)
    result = job(spark, source, **job_kwargs)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
