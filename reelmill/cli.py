"""Command-line interface. See `python -m reelmill --help`."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans import etl
from reelmill.plans.delivery_audit import audit_folders
from reelmill.plans.ratings.loading import resumable_file_load
from reelmill.plans.updates import incremental
from reelmill.session import build_session
from reelmill.sinks.database import Database
from reelmill.sinks.warehouse import CHUNK_ROWS, Warehouse
from reelmill.sources.tables import SourceError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except SourceError as error:
        raise SystemExit(f"reelmill: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Clean, reconcile and load film data with Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    tables = commands.add_parser("etl", help="run the whole job on the source tables")
    tables.add_argument("--source", required=True, help="folder of the source tables")
    tables.set_defaults(run=_run_on_tables)

    files = commands.add_parser(
        "etl-files", help="run the whole job on folders of JSON and CSV files"
    )
    files.add_argument(
        "--json-lines",
        action="store_true",
        help="the wiki files hold one page per line",
    )
    files.set_defaults(run=_run_on_files)

    audit = commands.add_parser(
        "audit", help="report on every file of a delivery, without loading it"
    )
    audit.set_defaults(run=_audit)
    for command in (files, audit):
        for name in ("wiki", "catalog", "ratings"):
            command.add_argument(
                f"--{name}", required=True, help=f"folder of the {name} files"
            )

    delivery = commands.add_parser(
        "deliver", help="apply one delivery to the three output tables"
    )
    delivery.add_argument(
        "--source", required=True, help="folder of the delivery's tables"
    )
    delivery.add_argument(
        "--name",
        required=True,
        help="its name, of a-z, 0-9 and -; a known name is skipped",
    )
    delivery.add_argument(
        "--snapshot", action="store_true", help="it holds the first tables, not updates"
    )
    delivery.set_defaults(run=_deliver)
    for command in (audit, delivery):
        command.add_argument("--target", required=True, help="warehouse folder")

    ratings = commands.add_parser(
        "load-ratings", help="load ratings CSV files chunk by chunk, or resume that"
    )
    ratings.add_argument("--ratings", required=True, help="folder of the ratings files")
    ratings.add_argument(
        "--chunk-rows", type=int, default=CHUNK_ROWS, help="rows in a chunk"
    )
    ratings.set_defaults(run=_load_ratings)

    for command in (tables, files, ratings):
        command.add_argument(
            "--target",
            required=True,
            help="warehouse folder, or a URL that starts with jdbc:",
        )
        command.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file with user, password and other options",
        )
        command.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="writers at a time",
        )
        command.add_argument(
            "--batch-rows",
            type=int,
            default=Database.batch_rows,
            help="rows in a JDBC batch",
        )

    job = commands.add_parser("job", help="run any other job")
    job.add_argument(
        "job",
        type=_find_job,
        help="its path in the package, such as plans.movies.audits.blank_titles",
    )
    job.add_argument("--source", required=True, help="folder of the source tables")
    job.add_argument(
        "--target",
        help="warehouse folder for its tables and its result; without it, rows are shown",
    )
    job.set_defaults(run=_run_job)
    return parser


def _run_on_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    etl.run_on_tables(spark, args.source, _build_sink(spark, args))


def _run_on_files(spark: SparkSession, args: argparse.Namespace) -> None:
    etl.run_on_files(
        spark,
        args.wiki,
        args.catalog,
        args.ratings,
        _build_sink(spark, args),
        args.json_lines,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    report = audit_folders(
        args.wiki, args.catalog, args.ratings, Warehouse(spark, args.target)
    )
    report.groupBy("source", "verdict").count().orderBy("source", "verdict").show()


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    read_delivery = (
        incremental.read_snapshot if args.snapshot else incremental.read_updates
    )
    incremental.apply_delivery(
        read_delivery(spark, args.source, args.name), Warehouse(spark, args.target)
    )


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    resumable_file_load(
        spark, args.ratings, _build_sink(spark, args), args.chunk_rows
    ).run(args.connections)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    accepts_target = "target" in inspect.signature(args.job).parameters
    result = (
        args.job(spark, args.source, args.target)
        if accepts_target
        else args.job(spark, args.source)
    )
    if args.target:
        Warehouse(spark, args.target).table(f"{args.job.__name__}_result").replace(
            result
        )
    else:
        result.show()


def _build_sink(spark: SparkSession, args: argparse.Namespace) -> Warehouse | Database:
    if not args.target.startswith("jdbc:"):
        return Warehouse(spark, args.target)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, args.target, properties, args.connections, args.batch_rows)


def _find_job(path: str) -> Callable[..., DataFrame]:
    module, _, name = f"reelmill.{path}".rpartition(".")
    try:
        job = getattr(importlib.import_module(module), name)
        inspect.signature(job).bind(spark=None, source=None)
    except (ModuleNotFoundError, AttributeError, TypeError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} is not a job that takes (spark, source)"
        ) from error
    return job
