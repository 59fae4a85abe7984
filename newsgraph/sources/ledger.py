"""The ledger of loaded files: a published table, and a staging table that loads append their entries to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.reporting import report_rows, report_totals
from newsgraph.schema import LEDGER_ENTRY_SCHEMA
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.versioned import VersionedTable

# Deduplication keeps each file's entry with the greatest values in these columns, compared in order.
PRECEDENCE_COLUMNS = (
    "loaded_at",
    "total_rows",
    "downloaded_at",
    "size_mb",
    "file_stamp",
    "translingual",
)

MAX_REPORTED_ENTRIES = 300


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each file. The result does not depend on row order or duplicate rows."""
    latest_df = entries_df.groupBy("file_name", "file_ts").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("latest")
    )
    return latest_df.select("file_name", "file_ts", "latest.*").selectExpr(
        *LEDGER_ENTRY_SCHEMA.names
    )


class Ledger:
    """The load ledger under a root folder. A missing published or staging table reads as empty."""

    def __init__(self, root: Folder):
        self.published = VersionedTable(root.child("load_ledger"), LEDGER_ENTRY_SCHEMA)
        self.staging = VersionedTable(root.child("ledger_staging"), LEDGER_ENTRY_SCHEMA)

    def stage(self, entries_df: DataFrame) -> None:
        """Append entries to the staging table."""
        self.staging.append(entries_df)

    def publish(self) -> None:
        """Upsert any staged entries into the published table, then clear the staging table.

        The upsert is idempotent, so it is safe to retry after a failure between the two steps.
        """
        if self.staging.folders():
            self.published.replace(
                get_latest_entries(
                    self.published.read().unionByName(self.staging.read())
                )
            )
            self.staging.clear()
            self.staging.remove_own_superseded()


def report_ledger(entries_df: DataFrame) -> DataFrame:
    """Log the oldest entries and the file and record counts, then return the entries unchanged."""
    report_rows(
        "Oldest ledger entries",
        entries_df.orderBy("file_ts", "file_name"),
        MAX_REPORTED_ENTRIES,
    )
    report_totals("Ledger", entries_df, files=F.count("*"), records=F.sum("total_rows"))
    return entries_df
