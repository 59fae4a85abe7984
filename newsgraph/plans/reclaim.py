"""Reclaim the storage used by superseded writes.

A run deletes only its own writes. Files from earlier runs are reported so that the table owner can expire them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.values import sum_or_zero
from newsgraph.reporting import report_each
from newsgraph.schema import LONG, TEXT, struct
from newsgraph.sources.commits import WRITE_GLOB
from newsgraph.sources.versioned import VersionedTable, empty_frame

RECLAIM_REPORT_SCHEMA = struct(
    table_name=TEXT,
    live_rows=LONG,
    rows_on_disk=LONG,
    files_removed=LONG,
    bytes_freed=LONG,
)

_DATA_FILE_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}


def _list_data_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    if not uris:
        return empty_frame(spark, struct(path=TEXT, length=LONG))
    return spark.read.load(list(uris), "binaryFile", **_DATA_FILE_READ_OPTIONS).select(
        "path", "length"
    )


def count_rows_on_disk(table: VersionedTable) -> int:
    """Count the rows in all readable data files of a table, whether current, superseded or uncommitted."""
    write_dirs = [
        *table.root.find(WRITE_GLOB),
        *table.root.find(f"{WRITE_GLOB}/_temporary/*"),
    ]
    if not write_dirs:
        return 0
    reader = table.root.spark.read.schema(table.schema).options(
        ignoreCorruptFiles=True, **_DATA_FILE_READ_OPTIONS
    )
    return reader.parquet(
        *(table.root.child(write_dir).uri for write_dir in write_dirs)
    ).count()


def _reclaim_table(name: str, table: VersionedTable, dry_run: bool) -> tuple[int, int]:
    """Log a table's superseded files, delete those this run wrote and return the deleted file count and bytes."""
    spark = table.root.spark
    own_uris = table.own_superseded()
    files_to_delete = _list_data_files(spark, own_uris)
    report_each(f"To delete from {name}", files_to_delete)
    report_each(
        f"Left in {name} for its owner",
        _list_data_files(spark, sorted({*table.superseded()} - {*own_uris})),
    )
    if dry_run:
        return 0, 0
    files_removed, bytes_freed = files_to_delete.agg(
        F.count("*"), sum_or_zero("length")
    ).first()
    table.remove_own_superseded()
    return files_removed, bytes_freed


def reclaim_tables(
    spark: SparkSession,
    tables_by_name: Mapping[str, VersionedTable],
    dry_run: bool = False,
) -> DataFrame:
    """Delete superseded writes made by these table instances and return a :data:`RECLAIM_REPORT_SCHEMA` row per table.

    Call this only once the superseded versions have no readers. Current and in-progress writes are never touched, so
    an interruption leaves every table intact and the deletion is idempotent. ``dry_run`` reports without deleting.
    """
    rows = []
    for name, table in tables_by_name.items():
        deletion_stats = _reclaim_table(name, table, dry_run)
        rows.append(
            (name, table.read().count(), count_rows_on_disk(table), *deletion_stats)
        )
    return spark.createDataFrame(rows, RECLAIM_REPORT_SCHEMA)
