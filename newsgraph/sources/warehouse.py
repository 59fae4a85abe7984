"""All tables written by the load jobs, under one root folder."""

from pyspark.sql import DataFrame, SparkSession

from newsgraph.schema import (
    DOWNLOAD_METRIC_SCHEMA,
    FAILED_DOWNLOAD_SCHEMA,
    TEXT,
    struct,
)
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.ledger import Ledger
from newsgraph.sources.store import RecordStore
from newsgraph.sources.versioned import VersionedTable


class Warehouse:
    """The record store, ledger and download tables at ``uri``, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, uri: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, uri)
        self.store = RecordStore(self.root)
        self.ledger = Ledger(self.root)
        self.download_metrics = VersionedTable(
            self.root.child("download_metrics"), DOWNLOAD_METRIC_SCHEMA
        )
        self.chosen_downloads = VersionedTable(
            self.root.child("chosen_downloads"), struct(file_name=TEXT, url=TEXT)
        )
        self.failed_downloads = VersionedTable(
            self.root.child("failed_downloads"), FAILED_DOWNLOAD_SCHEMA
        )

    def superseded(self) -> list[str]:
        """Return the URIs of obsolete folders across all tables, which the owner can delete."""
        download_tables = (
            self.download_metrics,
            self.chosen_downloads,
            self.failed_downloads,
        )
        tables = (
            self.store,
            self.ledger.published,
            self.ledger.staging,
            *download_tables,
        )
        return [uri for table in tables for uri in table.superseded()]

    def tables(self) -> dict[str, DataFrame]:
        """Return the warehouse tables by name, for use as any job's ``tables`` argument."""
        landed_file_exprs = (
            "file_name",
            "bigint(size_mb * 1000000) AS size_bytes",
            "downloaded_at AS modified_at",
        )
        return {
            "articles": self.store.read(),
            "landed_files": self.download_metrics.read().selectExpr(*landed_file_exprs),
            "load_ledger": self.ledger.published.read(),
            "ledger_staging": self.ledger.staging.read(),
            "chosen_downloads": self.chosen_downloads.read(),
            "failed_downloads": self.failed_downloads.read(),
        }
