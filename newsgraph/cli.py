"""Command-line interface. See ``python -m newsgraph --help``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

import newsgraph
from newsgraph.functions.filenames import BATCH_KEY_DIGITS
from newsgraph.parsing.codebook import publish_codebook, read_codebook_file
from newsgraph.parsing.listing import LAST_UPDATE, MASTER
from newsgraph.plans.cycle import CycleOptions, run_cycle
from newsgraph.plans.flat_tables import publish_flat_tables, register_flat_tables
from newsgraph.plans.maintenance import (
    compact_days,
    find_fragmented_days,
    remove_repeats,
)
from newsgraph.plans.selection import DownloadRange
from newsgraph.reporting import log
from newsgraph.session import build_session
from newsgraph.sources.tables import Tables, available_tables, register_views
from newsgraph.sources.warehouse import Warehouse
from newsgraph.streaming.ingest import ingest_landing_folder
from newsgraph.streaming.runner import Pace

JOB_PACKAGES = ("analytics", "models", "parsing", "plans", "search", "streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions that transform the feed's tables into a DataFrame, keyed by name."""
    jobs_by_name = {}
    for package in (
        importlib.import_module(f"newsgraph.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_names = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required_names in (["spark", "tables"], ["spark", "data_dir"])


def _parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict:
    """Parse NAME=VALUE pairs using the job's type hints: strings as is, datetimes as ISO 8601, the rest as JSON."""
    parameters = inspect.signature(job).parameters
    arguments = {}
    parsers = {
        str: str,
        str | None: str,
        datetime: datetime.fromisoformat,
        Pace: lambda text: Pace(**json.loads(text)),
    }
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it takes {list(parameters)[2:]}"
            )
        arguments[name] = parsers.get(parameters[name].annotation, json.loads)(value)
    return arguments


def _resolve_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.warehouse:
        exported_tables = available_tables(spark, options.data) if options.data else {}
        return exported_tables | Warehouse(spark, options.warehouse).tables()
    if not options.data:
        raise SystemExit("give --data, --warehouse or both")
    return options.data


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.format(options.format).option("header", True).save(options.save)
    else:
        result_df.show(options.rows, truncate=80)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    if options.warehouse and "data_dir" in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} follows the files of a --data folder, and cannot read a warehouse"
        )
    _output_result(
        job(
            spark,
            _resolve_tables(spark, options),
            **_parse_job_arguments(job, options.set),
        ),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.flat:
        register_flat_tables(spark, options.flat)
    else:
        register_views(spark, _resolve_tables(spark, options))
    _output_result(spark.sql(options.statement), options)


def _cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    cycle_options = CycleOptions(
        lists=options.lists
        or {MASTER: options.master_list, LAST_UPDATE: options.last_update_list},
        landing_dir=options.landing,
        warehouse_dir=options.warehouse,
        wanted=DownloadRange(options.start_date, options.end_date, options.resume),
        period=options.period,
        strict=options.strict,
        download=options.download,
        mirror=options.mirror,
    )
    run_cycle(spark, cycle_options).show()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_options = Pace(options.files_per_batch, options.interval)
    ingest_landing_folder(
        Warehouse(spark, options.warehouse).store,
        options.landing,
        options.period,
        stream_options,
    )


def _tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Warehouse(spark, options.warehouse).store
    if options.remove_repeats:
        remove_repeats(store)
    compact_days(store, find_fragmented_days(store))


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for uri in Warehouse(spark, options.warehouse).superseded():
        print(uri)


def _codebook(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_codebook(read_codebook_file(spark, options.file), options.output)


def _flatten(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        publish_flat_tables(
            spark, _resolve_tables(spark, options), options.codebook, options.output
        ),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newsgraph",
        description=newsgraph.__doc__,
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="report only refusals and failures"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    load_parent = argparse.ArgumentParser(add_help=False)
    load_parent.add_argument(
        "--landing", required=True, help="folder of downloaded record files"
    )
    load_parent.add_argument(
        "--warehouse", required=True, help="folder of the record store and the ledger"
    )
    load_parent.add_argument(
        "--period",
        choices=BATCH_KEY_DIGITS,
        default="daily",
        help="how files are batched",
    )

    query_parent = argparse.ArgumentParser(add_help=False)
    query_parent.add_argument(
        "--data", help="folder of input tables named <table>.parquet"
    )
    query_parent.add_argument(
        "--warehouse",
        help="take the records, the ledger and the landed files from this warehouse",
    )
    query_parent.add_argument(
        "--save",
        help="write the whole result to this new folder instead of showing its start",
    )
    query_parent.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    query_parent.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    cycle_parser = add_command(
        "cycle", _cycle, "download what is new and load it", load_parent
    )
    list_source_group = cycle_parser.add_mutually_exclusive_group(required=True)
    list_source_group.add_argument("--lists", help="folder of saved file lists")
    list_source_group.add_argument(
        "--master-list",
        action="append",
        metavar="URL",
        help="a family's list of all files",
    )
    cycle_parser.add_argument(
        "--last-update-list",
        action="append",
        metavar="URL",
        help="a family's list of the newest files",
    )
    cycle_parser.add_argument(
        "--start-date", default=DownloadRange.start_date, metavar="YYYY-MM-DD"
    )
    cycle_parser.add_argument(
        "--end-date", default=DownloadRange.end_date, metavar="YYYY-MM-DD|now"
    )
    cycle_parser.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="start at the start date, to backfill",
    )
    cycle_parser.add_argument(
        "--no-download",
        dest="download",
        action="store_false",
        help="only load what has landed",
    )
    cycle_parser.add_argument(
        "--mirror", help="web address or folder to take the archives from"
    )
    cycle_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse batches that hold an unreadable value",
    )

    follow_parser = add_command(
        "follow", _follow, "load the landing folder as a stream", load_parent
    )
    follow_parser.add_argument(
        "--interval",
        help="keep running, and look for files this often, such as '5 minutes'",
    )
    follow_parser.add_argument("--files-per-batch", type=int)

    tidy_parser = add_command(
        "tidy", _tidy, "compact the days that lie in too many files"
    )
    tidy_parser.add_argument("--warehouse", required=True)
    tidy_parser.add_argument(
        "--remove-repeats",
        action="store_true",
        help="first keep only one record per id",
    )

    superseded_parser = add_command(
        "superseded", _superseded, "print the folders that no table needs any more"
    )
    superseded_parser.add_argument("--warehouse", required=True)

    codebook_parser = add_command(
        "codebook", _codebook, "load the codebook from its tab-separated text file"
    )
    codebook_parser.add_argument("file")
    codebook_parser.add_argument(
        "--output",
        required=True,
        help="folder for the typed table and the invalid lines",
    )

    flatten_parser = add_command(
        "flatten",
        _flatten,
        "publish the records as flat tables for SQL users",
        query_parent,
    )
    flatten_parser.add_argument(
        "--codebook", required=True, help="the codebook's text file"
    )
    flatten_parser.add_argument(
        "--output", required=True, help="folder of the flat tables"
    )

    run_parser = add_command("run", _run, "run one job", query_parent)
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    sql_parser = add_command(
        "sql", _sql, "run a Spark SQL statement over the tables", query_parent
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--flat", help="query the flat tables in this folder instead"
    )

    add_command("jobs", None, "list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that a scheduler can detect the failure."""
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
