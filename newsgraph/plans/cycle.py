"""Scheduler entry point: download new files, refresh the download metrics, and load pending files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import validate_period
from newsgraph.functions.values import sum_or_zero
from newsgraph.operators.materialise import materialise_with_stats
from newsgraph.parsing.listing import saved_lists
from newsgraph.plans.archives import FAILED, UNPACKED, download_files, served_lists
from newsgraph.plans.ingest import load_pending_files
from newsgraph.plans.metrics import refresh_download_metrics
from newsgraph.plans.selection import DownloadRange, choose_downloads
from newsgraph.sources.landing import list_files
from newsgraph.sources.warehouse import Warehouse

# After this many failed cycles, a file is no longer queued for retry and needs a backfill.
MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class CycleOptions:
    """Paths and settings for an ingestion cycle.

    ``lists`` is a folder of saved file lists, or a mapping of list name to URLs. If ``download`` is false, files are
    selected and reported, but an external tool must deliver them to the landing folder.
    """

    lists: str | Mapping[str, Sequence[str]]
    landing_dir: str
    warehouse_dir: str
    wanted: DownloadRange = DownloadRange()
    period: str = "daily"
    strict: bool = False
    download: bool = True
    mirror: str | None = None

    def __post_init__(self):
        validate_period(self.period)


def _download(
    warehouse: Warehouse, options: CycleOptions, selected: DataFrame, landed: DataFrame
) -> bool:
    """Download the selected files, retry previous failures, record failures, and return whether any file landed."""
    previous_failures = warehouse.failed_downloads.read()
    retryable = previous_failures.filter(F.col("attempts") < MAX_ATTEMPTS)
    to_download = selected.select("file_name", "url").union(
        retryable.select("file_name", "url")
    )
    if to_download.isEmpty():
        return False
    results = download_files(to_download, options.landing_dir, options.mirror, landed)
    failures = (
        results.filter(F.col("status") == FAILED)
        .join(
            to_download.groupBy("file_name").agg(F.max("url").alias("url")), "file_name"
        )
        .join(previous_failures.select("file_name", "attempts"), "file_name", "left")
        .selectExpr("file_name", "url", "error", "nvl(attempts, 0) + 1 AS attempts")
    )
    warehouse.failed_downloads.replace(
        failures.unionByName(previous_failures.join(results, "file_name", "anti"))
    )
    has_new_files = not results.filter(F.col("status") == UNPACKED).isEmpty()
    if not has_new_files and not failures.filter("attempts = 1").isEmpty():
        raise OSError(
            f"every download failed; see {warehouse.failed_downloads.root.uri}"
        )
    return has_new_files


def run_cycle(
    spark: SparkSession,
    options: CycleOptions,
    run_at: datetime | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Run the download, metrics and load stages in order and return one row of counts.

    A failed stage raises, so later stages do not run, and the whole cycle is safe to rerun. Pass an ``inventory`` of
    the landing folder, such as an object store inventory report, to avoid listing the folder.
    """
    run_at = run_at or datetime.now(UTC).replace(microsecond=0)
    warehouse = Warehouse(spark, options.warehouse_dir)
    landed = list_files(spark, options.landing_dir) if inventory is None else inventory

    list_reader = (served_lists if isinstance(options.lists, Mapping) else saved_lists)(
        spark, options.lists
    )
    selected = materialise_with_stats(
        choose_downloads(list_reader, landed, options.wanted, run_at)
    )
    warehouse.chosen_downloads.replace(selected.rows)
    if options.download and _download(warehouse, options, selected.rows, landed):
        landed = list_files(spark, options.landing_dir)

    metrics = refresh_download_metrics(warehouse, landed)

    load_report = load_pending_files(
        warehouse, options.landing_dir, run_at, options.period, options.strict
    )

    counts = {
        "urls_selected": selected.count,
        "files_held": metrics.count(),
        "files_pending": load_report.files_pending,
        "lines_stored": load_report.lines_stored,
    }
    return load_report.ledger.agg(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        F.count("*").alias("ledger_files"),
        sum_or_zero("total_rows").alias("ledger_records"),
    )
