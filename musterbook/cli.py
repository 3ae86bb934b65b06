"""Run data loads, reports and SQL queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from musterbook import loader, plans, streaming
from musterbook.datasets import DATASETS
from musterbook.functions.odds import register_sql_functions
from musterbook.schema import Dataset
from musterbook.session import build_session
from musterbook.sources import jdbc
from musterbook.sources.csv_tables import write_csv
from musterbook.sources.tables import register_views
from musterbook.streaming.runner import Pace
from musterbook.workspace import scratch_space

Job = Callable[..., DataFrame]

# Parsers for job option values, keyed by the type of the parameter's default.
_OPTION_PARSERS: dict[type, Callable[[str], object]] = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    tuple: lambda value: tuple(value.split(",")),
    Pace: Pace.parse,
}


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required in (["spark", "data_dir"], ["spark", "source"])


def find_jobs() -> dict[str, Job]:
    """Find public ``plans`` and ``streaming`` functions that require only a session and a path."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name != "inputs"
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(func)
    }


def _parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    optional_params = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in optional_params:
            valid_names = ", ".join(optional_params) or "no options"
            raise ValueError(f"{job.__name__} takes {valid_names}, not {name}")
        options[name] = _OPTION_PARSERS.get(type(optional_params[name].default), str)(
            raw_value
        )
    return options


def _resolve_dataset(args: argparse.Namespace) -> Dataset:
    layout = json.loads(Path(args.layout).read_text("utf-8")) if args.layout else {}
    return DATASETS[args.dataset].with_layout(layout)


def _output_result(df: DataFrame, args: argparse.Namespace) -> int:
    if args.csv:
        write_csv(df, args.csv)
    elif args.parquet:
        df.write.parquet(args.parquet)
    else:
        df.show(args.show, truncate=False)
    return 0


def _list(args: argparse.Namespace) -> int:
    """List the available jobs."""
    for name, job in find_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(args: argparse.Namespace) -> int:
    """Run a job on a data directory."""
    job = find_jobs().get(args.job)
    if job is None:
        raise ValueError(f"there is no job named {args.job}; see the list command")
    options = _parse_job_options(job, args.options)
    spark = build_session(args.master)
    with scratch_space(spark):
        return _output_result(job(spark, args.data_dir, **options), args)


def _sql(args: argparse.Namespace) -> int:
    """Query a data directory's tables in Spark SQL, with the probability functions registered."""
    spark = build_session(args.master)
    register_views(spark, args.data_dir)
    register_sql_functions(spark)
    return _output_result(spark.sql(args.query), args)


def _load(args: argparse.Namespace) -> int:
    """Overwrite a database with a dataset's validated tables."""
    load_args = (
        build_session(args.master),
        _resolve_dataset(args),
        args.source,
        args.target,
    )
    if args.on_error == "stop":
        result = loader.load_until_error(*load_args)
        result.summary.show(truncate=False)
        return 1 if result.fault else 0
    if args.on_error == "refuse":
        report_path = args.report or f"{args.target.rstrip('/')}-report"
        database = loader.publish_if_clean(*load_args, report_path)
    else:
        database = loader.rebuild_database(*load_args)
    print(f"release {database.number} of {database.root}: {', '.join(database.names)}")
    return 0


def _audit(args: argparse.Namespace) -> int:
    """Report all of a dataset's rule violations without loading it."""
    spark = build_session(args.master)
    report = loader.audit_dataset(
        spark, _resolve_dataset(args), args.source, args.report
    )
    report.read(loader.VIOLATION_COUNTS).orderBy("table_name", "rule_name").show(
        100, False
    )
    return 0 if report.read(loader.VIOLATIONS).isEmpty() else 1


def _deliver(args: argparse.Namespace) -> int:
    """Overwrite a dataset's tables in a relational database with their valid rows."""
    spark = build_session(args.master)
    dataset = _resolve_dataset(args)
    properties = (
        json.loads(Path(args.properties).read_text("utf-8")) if args.properties else {}
    )
    with scratch_space(spark):
        valid_rows = loader.sound_rows(spark, dataset, args.source)
        jdbc.deliver(spark, dataset, valid_rows, jdbc.Connection(args.url, properties))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(handler=handler)
        return subparser

    output_parser = argparse.ArgumentParser(add_help=False)
    output_group = output_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )

    dataset_parser = argparse.ArgumentParser(add_help=False)
    dataset_parser.add_argument("dataset", choices=DATASETS)
    dataset_parser.add_argument("source", help="folder of CSV files or raw tables")
    dataset_parser.add_argument(
        "--layout", help="JSON file with other file names and headers"
    )

    add_command("list", _list)
    run = add_command("run", _run, output_parser)
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="the job's own parameters"
    )
    sql = add_command("sql", _sql, output_parser)
    sql.add_argument("data_dir")
    sql.add_argument("query")
    load = add_command("load", _load, dataset_parser)
    load.add_argument("target")
    load.add_argument(
        "--on-error", choices=("quarantine", "stop", "refuse"), default="quarantine"
    )
    load.add_argument("--report", help="where a refusing load lists its findings")
    add_command("audit", _audit, dataset_parser).add_argument("report")
    export = add_command("deliver", _deliver, dataset_parser)
    export.add_argument("url", help="JDBC URL")
    export.add_argument(
        "--properties", help="JSON file with user, password and other properties"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if validation fails, and 2 for a usage error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        return args.handler(args)
    except (
        loader.RefreshBlocked,
        ValueError,
        AnalysisException,
        FileNotFoundError,
    ) as error:
        print(f"musterbook: {error}", file=sys.stderr)
        return 1 if isinstance(error, loader.RefreshBlocked) else 2
