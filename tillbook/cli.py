"""Command-line interface to load a store from a landing zone, query it and run jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import (
    analytics,
    audits,
    charts,
    estimates,
    loads,
    reports,
    streams,
    uploads,
)
from tillbook.operators.loading import build_status_df
from tillbook.session import build_session
from tillbook.sources.exports import OutputFolder
from tillbook.sources.landing import read_landing_zone, scan_landing_zone
from tillbook.sources.store import Store, open_shop
from tillbook.sources.uploads import upload_lines_path
from tillbook.streaming.loads import StreamLoader
from tillbook.streaming.replay import run_available_now
from tillbook.workflows import gated_loads, legacy_load, load_runs
from tillbook.workflows.publishing import load_and_publish

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        reports,
        charts,
        loads,
        uploads,
        audits,
        analytics,
        estimates,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each rejection scope (what one invalid line blocks) to the load function that implements it.
_LOAD_POLICIES = {
    "line": load_runs.load_and_report,
    "file": gated_loads.load_clean_files,
    "folder": gated_loads.load_all_or_nothing,
}
_FOLDER_HELP = {
    "uploads": "landing zone with one folder of CSV files per entity",
    "store": "folder of the stored tables",
    "to": "folder of the new store",
    "output": "folder for the reports and chart datasets",
    "checkpoint": "folder in which the stream records its progress",
    "data": "folder with the stored tables and upload_lines",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    result_df = args.command(build_session(args.master, spark_conf), args)
    if result_df is not None:
        result_df.show(args.show, truncate=False)


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the uploads into the store, then write all reports and chart datasets."""
    output = OutputFolder.of(spark, args.output, args.clock)
    return load_and_publish(Store(spark, args.store), args.uploads, output).orderBy(
        "kind", "name"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the uploads into the store."""
    if args.checks == "legacy" and (args.date_format or args.hold_back):
        raise SystemExit("the legacy checks take neither --date-format nor --hold-back")
    store = Store(spark, args.store)
    lines_df = scan_landing_zone(spark, args.uploads)
    if args.checks == "legacy":
        return build_status_df(
            spark, legacy_load.load_with_legacy_checks(store, lines_df)[1]
        )
    return _LOAD_POLICIES[args.hold_back or "line"](
        store, lines_df, date_formats=args.date_format
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the files that have arrived since the last run."""
    loader = StreamLoader(Store(spark, args.store), quarantine_dir=args.quarantine)
    read_options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    run_available_now(
        loader.from_landing_zone(args.uploads, **read_options), args.checkpoint
    )


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the store to a new folder, compacting the small files left by frequent loads."""
    Store(spark, args.to).fill_from(Store(spark, args.store))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw upload lines to a data folder's upload_lines table, for jobs to read."""
    read_landing_zone(spark, args.uploads).write.parquet(upload_lines_path(args.data))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the stored tables."""
    return _save_csv(
        open_shop(spark, args.store).sql(args.statement), "query", args.save
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job on a data folder without modifying the folder."""
    return _save_csv(JOBS[args.job](spark, args.data), args.job, args.save)


def _save_csv(df: DataFrame, prefix: str, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return df
    return OutputFolder.of(df.sparkSession, output_dir).write_csv(df, prefix).rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=40, help="number of result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folder_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for folder_arg in folder_args:
            subparser.add_argument(
                f"--{folder_arg}", required=True, help=_FOLDER_HELP[folder_arg]
            )
        return subparser

    update_parser = add_command("update", _update, "uploads", "store", "output")
    update_parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="time to put in file names"
    )
    load_parser = add_command("load", _load, "uploads", "store")
    load_parser.add_argument(
        "--hold-back",
        choices=_LOAD_POLICIES,
        help="what an invalid line blocks; by default itself",
    )
    load_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="also accept dates such as dd-MM-yyyy",
    )
    load_parser.add_argument(
        "--checks", choices=["standard", "legacy"], help="the rules to load by"
    )
    stream_parser = add_command("stream", _stream, "uploads", "store", "checkpoint")
    stream_parser.add_argument("--quarantine", help="folder for the invalid lines")
    stream_parser.add_argument(
        "--files-per-batch", help="work off a backlog in batches of this size"
    )
    add_command("copy", _copy, "store", "to")
    add_command("ingest", _ingest, "uploads", "data")
    sql_parser = add_command("sql", _sql, "store")
    sql_parser.add_argument("statement")
    run_parser = add_command("run", _run, "data")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the jobs command"
    )
    for subparser in (sql_parser, run_parser):
        subparser.add_argument(
            "--save", help="folder to write the whole result to, as CSV"
        )
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(command=None)
    return parser
