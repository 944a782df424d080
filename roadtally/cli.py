"""The command line: the monthly run, single queries, SQL over the published tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally import plans
from roadtally.errors import InvalidRequest, JobError
from roadtally.jobs.monthly import STEPS
from roadtally.jobs.publish import run_sql
from roadtally.lake import Lake
from roadtally.plans.integration import monthly_run
from roadtally.runtime import get_session, scratch_scope
from roadtally.settings import Settings
from roadtally.streaming import queries as streams


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public batch and streaming query functions that take ``spark`` and ``data_dir``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in (*modules, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _load_settings(args: argparse.Namespace) -> Settings:
    return Settings.from_file(args.settings) if args.settings else Settings()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run_args = (args.step, args.regions, args.month)
    return monthly_run(
        spark,
        args.data_dir,
        args.out_dir,
        *run_args,
        _load_settings(args),
        args.rebuild,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = available_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        "regions": args.regions and args.regions.split(","),
        "month": args.month,
        "links": args.links,
    }
    provided_options = {name: value for name, value in options.items() if value}
    if unsupported := sorted(provided_options.keys() - query_params):
        raise InvalidRequest(f"{args.name} does not take --{', --'.join(unsupported)}")
    kwargs = {
        "out_dir": args.out_dir,
        "settings": _load_settings(args),
        **provided_options,
    }
    return query(
        spark,
        args.data_dir,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sql(Lake(spark, args.out_dir), args.text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    run = subparsers.add_parser("run", help="run steps of the monthly job")
    run.add_argument(
        "--step",
        default="all",
        help=f"all, or a comma-separated list of: {', '.join(STEPS)}",
    )
    run.add_argument(
        "--rebuild", action="store_true", help="parse finished region-months again"
    )
    run.set_defaults(action=_run)

    query = subparsers.add_parser("query", help="run one query")
    query.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument(
        "--links",
        metavar="TABLE",
        help="your road network as Parquet (default: road_links)",
    )
    query.set_defaults(action=_query)

    sql = subparsers.add_parser(
        "sql", help="run SQL over the views counts, counts_unified_1h and stations"
    )
    sql.add_argument("text")
    sql.set_defaults(action=_sql)

    for command in (run, query):
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--regions", help="comma-separated region keys (default: all)"
        )
        command.add_argument(
            "--month", help="yyyy-MM (default: every month in the input)"
        )
        command.add_argument("--settings", help="TOML file with endpoints and credits")
    for command in (run, query, sql):
        command.add_argument(
            "--out-dir",
            required=command is not query,
            help="root folder of the outputs",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print when not saving",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(available_queries().items()):
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadtally").setLevel(logging.INFO)
    spark = get_session()
    try:
        with scratch_scope(spark):
            result = args.action(spark, args)
            if args.save:
                result.write.parquet(args.save, compression="zstd")
            else:
                result.show(args.show, truncate=60)
    except JobError as error:
        print(f"roadtally: {error}", file=sys.stderr)
        return 1
    return 0
