"""File-level jobs that compute download metrics, build ledger entries from them and publish the ledger."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import (
    file_stamp,
    file_timestamp,
    is_record_file,
    is_translingual,
)
from newsgraph.functions.times import to_utc, truncate_to_seconds
from newsgraph.reporting import report_rows, report_totals
from newsgraph.schema import LEDGER_ENTRY_SCHEMA, MEGABYTES
from newsgraph.sources.ledger import report_ledger
from newsgraph.sources.tables import Tables, read_articles, read_or_empty, read_table
from newsgraph.sources.versioned import empty_frame
from newsgraph.sources.warehouse import Warehouse

MAX_REPORTED_FILES = 200

# Jobs over exported tables take their run time as an argument so that reruns are deterministic.
EXPORT_TIME = datetime(2024, 3, 13, tzinfo=UTC)


def download_metrics(landed_files: DataFrame) -> DataFrame:
    """Return the stamp, timestamp, family, size and download time of each record file in a landing folder listing."""
    return landed_files.filter(is_record_file()).select(
        "file_name",
        file_stamp().alias("file_stamp"),
        file_timestamp().alias("file_ts"),
        is_translingual().alias("translingual"),
        F.expr("size_bytes * 0.000001BD").try_cast(MEGABYTES).alias("size_mb"),
        truncate_to_seconds("modified_at").alias("downloaded_at"),
    )


def refresh_download_metrics(
    warehouse: Warehouse, landed_files: DataFrame
) -> DataFrame:
    """Overwrite the download metrics snapshot and return it. Nothing is written if the listing has no record files."""
    metrics = download_metrics(landed_files)
    if metrics.isEmpty():
        return empty_frame(warehouse.spark, metrics.schema)
    warehouse.download_metrics.replace(metrics)
    snapshot = warehouse.download_metrics.read()
    report_rows(
        "Newest downloads",
        snapshot.orderBy(F.desc("file_ts"), "file_name"),
        MAX_REPORTED_FILES,
    )
    report_totals("Downloads", snapshot, files=F.count("*"))
    return snapshot


def build_ledger_entries(metrics_with_counts: DataFrame, run_at: datetime) -> DataFrame:
    """Build ledger entries from download metrics already joined with each file's ``total_rows``."""
    return metrics_with_counts.withColumn(
        "loaded_at", F.lit(to_utc(run_at))
    ).selectExpr(*LEDGER_ENTRY_SCHEMA.names)


def snapshot_download_metrics(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Refresh the download metrics of the warehouse at ``output`` from the landing folder listing."""
    return refresh_download_metrics(
        Warehouse(spark, output), read_table(spark, tables, "landed_files")
    )


def record_file_metrics(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    run_at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Recount the stored records for each landed file, then stage and return the ledger entries.

    This rebuilds a lost ledger from the record store alone.
    """
    metrics = download_metrics(read_table(spark, tables, "landed_files"))
    row_counts = (
        read_articles(spark, tables)
        .groupBy("record_id.file_stamp", "record_id.translingual")
        .agg(F.count("*").alias("total_rows"))
        .withColumnRenamed("file_stamp", "stamp_no")
    )
    metrics_with_counts = metrics.withColumn(
        "stamp_no", F.col("file_stamp").try_cast("bigint")
    ).join(row_counts, row_counts.columns[:2])
    ledger = Warehouse(spark, output).ledger
    ledger.stage(build_ledger_entries(metrics_with_counts, run_at))
    return ledger.staging.read_last_write()


def publish_ledger(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge an exported ledger and its staged entries into the ledger at ``output``, keeping the latest per file."""
    ledger = Warehouse(spark, output).ledger
    published, staged = (
        read_or_empty(spark, tables, name) for name in ("load_ledger", "ledger_staging")
    )
    ledger.stage(published.unionByName(staged))
    ledger.publish()
    return report_ledger(ledger.published.read())
