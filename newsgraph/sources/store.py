"""The record store: Parquet partitioned by ``family=/year=/month=/day=/write_no=``, plus a quarantine table."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from newsgraph.functions.filenames import (
    FEED_INTERVAL_SECONDS,
    batch_key,
    family_name,
    file_family,
    file_timestamp,
)
from newsgraph.functions.literals import parse_timestamp
from newsgraph.functions.times import utc_date
from newsgraph.parsing.records import explode_parse_errors
from newsgraph.schema import INT, LONG, RECORD_SCHEMA, TEXT, concat_schemas, struct
from newsgraph.sources.commits import (
    WRITE_GLOB,
    WRITE_NO,
    CommitLog,
    Snapshot,
    write_number,
)
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.versioned import read_folders

RECORDS_PER_FILE = 30_000

# Target about one file's worth of lines per task, but still parallelise small loads across a few tasks.
_LINES_PER_TASK = 25_000
_MIN_LINES_PER_TASK = 1_000
_SMALL_LOAD_TASKS = 8
BYTES_PER_SHARE = 32 * 1024 * 1024

DAY_PARTITION_SCHEMA = struct(family=TEXT, year=INT, month=INT, day=INT)

# Lineage columns stored with each record: its source file, the file its ID refers to, and any parse errors.
LINEAGE_SCHEMA = struct(
    file_name=TEXT, claimed_file=TEXT, faulty_fields=ArrayType(INT), faulty_line=TEXT
)

PARSE_ERROR_SCHEMA = struct(file_name=TEXT, field_no=INT, reason=TEXT, line=TEXT)

# Loaded line counts by source file and the file the record IDs refer to. Retained after the records are deleted.
LOAD_RECEIPT_SCHEMA = struct(file_name=TEXT, claimed_file=TEXT, lines=LONG)

_RECORDS = "records"
_QUARANTINE = "quarantine"
_RECEIPTS = "receipts"
_DAY_PARTITION_GLOB = "/".join(f"{name}=*" for name in DAY_PARTITION_SCHEMA.names)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _with_partition_columns(
    rows: DataFrame, family: Column, timestamp: Column
) -> DataFrame:
    partition_columns = {
        "family": family,
        "year": F.year("filed_on"),
        "month": F.month("filed_on"),
        "day": F.day("filed_on"),
    }
    return (
        rows.withColumn("filed_on", utc_date(timestamp))
        .withColumns(partition_columns)
        .drop("filed_on")
    )


def with_partitions_from_file_name(lines: DataFrame) -> DataFrame:
    """Add partition columns derived from ``file_name``."""
    return _with_partition_columns(lines, file_family(), file_timestamp())


def with_partitions_from_record_id(records: DataFrame) -> DataFrame:
    """Add partition columns derived from ``record_id``. Values that cannot be derived go to null partitions."""
    timestamp = F.expr(parse_timestamp("CAST(record_id.file_stamp AS string)"))
    return _with_partition_columns(
        records, family_name(F.col("record_id.translingual")), timestamp
    )


def repartition_by_row_count(lines: DataFrame, line_count: int) -> DataFrame:
    """Range-partition raw lines evenly by their partition columns, keeping each day in as few tasks as possible.

    Ranges are sized by row count, which drives parsing cost. AQE sizes partitions by compressed bytes, and would
    assign a large file of similar lines to a single task.
    """
    num_partitions = max(
        line_count // _LINES_PER_TASK + 1,
        min(line_count // _MIN_LINES_PER_TASK, _SMALL_LOAD_TASKS),
    )
    salted_df = lines.withColumn("draw", F.xxhash64("line", F.spark_partition_id()))
    return salted_df.repartitionByRange(
        num_partitions, *DAY_PARTITION_SCHEMA.names, "draw"
    ).drop("draw")


def repartition_by_file_size(lines: DataFrame, period: str) -> DataFrame:
    """Repartition raw lines evenly using ``file_size``, without an extra pass to count or sample them.

    Buckets are capped at :data:`BYTES_PER_SHARE`: larger files are salted across several, and smaller ones are packed
    with adjacent files of similar size in the same batch. The partition count matches the scan's, which scales with
    input bytes.
    """
    files_per_bucket = F.lit(BYTES_PER_SHARE) / F.col("file_size")
    # Each family has fewer than 2 ** 7 files per day.
    log2_group_size = F.least(
        F.greatest(F.floor(F.log2(files_per_bucket)), F.lit(0)), F.lit(7)
    )
    file_group = F.floor(
        F.pmod(F.unix_seconds(file_timestamp()), 24 * 60 * 60)
        / FEED_INTERVAL_SECONDS
        / 2**log2_group_size
    )
    salt = F.pmod(
        F.xxhash64("line", F.spark_partition_id()), F.ceil(1 / files_per_bucket)
    )
    bucketed_df = lines.withColumn(
        "share",
        F.xxhash64("family", batch_key(period), log2_group_size, file_group, salt),
    )
    return bucketed_df.repartition(max(lines.rdd.getNumPartitions(), 1), "share").drop(
        "share", "file_size"
    )


def day_partition_path() -> Column:
    """Return the relative path of a row's family and day partition."""
    segments = (
        f"concat('{name}=', coalesce(string({name}), '{_NULL_PARTITION}'))"
        for name in DAY_PARTITION_SCHEMA.names
    )
    return F.expr(f"concat_ws('/', {', '.join(segments)})")


def file_day() -> Column:
    """Return the date of a row's partition."""
    return F.make_date("year", "month", "day").alias("file_day")


def collect_day_partitions(rows: DataFrame) -> list[str]:
    """Collect the distinct day partition paths of ``rows``: at most three per calendar day."""
    return [
        row[0]
        for row in rows.select(*DAY_PARTITION_SCHEMA.names)
        .distinct()
        .select(day_partition_path())
        .collect()
    ]


def _live_write_paths(
    snapshot: Snapshot, table: str, days: Iterable[str] | None = None
) -> list[str]:
    """Return the snapshot's live write paths relative to ``table``, optionally limited to ``days``."""
    folders = sorted(
        snapshot.folders if days is None else (f"{table}/{day}" for day in days)
    )
    paths = (
        f"{folder}/{WRITE_NO}={write_no}"
        for folder in folders
        for write_no in snapshot.folders.get(folder, ())
    )
    return [
        path.removeprefix(f"{table}/") for path in paths if path.startswith(f"{table}/")
    ]


class RecordStore:
    """Typed records partitioned by family and day. A store that was never written reads as empty.

    Input rows must have the :data:`DAY_PARTITION_SCHEMA` columns, and the caller is responsible for repartitioning
    them. Missing columns are read back as null; ``extra`` declares any additional columns.
    """

    def __init__(
        self,
        root: Folder,
        extra: StructType | None = None,
        records_per_file: int = RECORDS_PER_FILE,
    ):
        self.root = root
        self.records_per_file = records_per_file
        self.schema = concat_schemas(
            RECORD_SCHEMA, LINEAGE_SCHEMA, extra or struct(), DAY_PARTITION_SCHEMA
        )
        self.log = CommitLog(root)
        self._records, self._quarantine, self._receipts = map(
            root.child, (_RECORDS, _QUARANTINE, _RECEIPTS)
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all records, or those in ``days`` (see :func:`collect_day_partitions`), listing only their folders."""
        folders = _live_write_paths(self.log.snapshot(), _RECORDS, days)
        return read_folders(self._records, self.schema, folders).drop(WRITE_NO)

    def quarantine(self) -> DataFrame:
        """Read the parse errors: one row per loaded line and invalid field, with the file name and raw line."""
        committed_writes = set(self.log.snapshot().writes())
        folders = [
            name
            for name in self._quarantine.find(WRITE_GLOB)
            if write_number(name) in committed_writes
        ]
        return read_folders(self._quarantine, PARSE_ERROR_SCHEMA, folders).drop(
            WRITE_NO
        )

    def receipts(self) -> DataFrame:
        """Read the :data:`LOAD_RECEIPT_SCHEMA` rows of all non-streaming appends, even for deleted records."""
        return read_folders(
            self._receipts,
            LOAD_RECEIPT_SCHEMA,
            _live_write_paths(self.log.snapshot(), _RECEIPTS),
        ).drop(WRITE_NO)

    def superseded(self) -> list[str]:
        """Return the URIs of superseded folders, which the owner may expire once all their readers have finished."""
        snapshot, uris = self.log.snapshot(), []
        for table, pattern in (
            (_RECORDS, f"{_DAY_PARTITION_GLOB}/{WRITE_GLOB}"),
            (_RECEIPTS, WRITE_GLOB),
        ):
            unreferenced_paths = sorted(
                set(self.root.child(table).find(pattern))
                - set(_live_write_paths(snapshot, table))
            )
            uris += [
                f"{self.root.uri}/{table}/{path}"
                for path in unreferenced_paths
                if write_number(path) <= snapshot.last
            ]
        return uris

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        days: Collection[str] | None = None,
    ) -> None:
        """Atomically append records with their parse errors and receipts. Already committed micro-batches are skipped.

        Pass ``days`` to avoid listing other partitions; it must include every partition the rows can belong to.
        """
        if self.log.has_stored(batch_id):
            return
        with self.log.commit(batch_id=batch_id) as snapshot:
            write_partition = f"{WRITE_NO}={snapshot.last}"
            # Reading a few columns back is far cheaper than parsing the lines again or caching the records.
            lineage_df = read_folders(
                self._records, LINEAGE_SCHEMA, self._write(rows, snapshot, days)
            )
            self._set_faults_aside(lineage_df, write_partition)
            if batch_id is None:
                receipts_df = self.receipts().union(
                    lineage_df.groupBy("file_name", "claimed_file").count()
                )
                receipts_df.hint("rebalance").write.parquet(
                    self._receipts.child(write_partition).uri
                )
                snapshot.folders[_RECEIPTS] = [snapshot.last]

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite all records in the store with ``rows``."""
        with self.log.commit() as snapshot:
            snapshot.folders = {_RECEIPTS: snapshot.folders.get(_RECEIPTS, [])}
            self._write(rows, snapshot)

    def rewrite(
        self, days: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically rewrite the records in ``days`` (see :func:`collect_day_partitions`) by applying ``transform``."""
        if days:
            with self.log.commit() as snapshot:
                for day in days:
                    snapshot.folders.pop(f"{_RECORDS}/{day}", None)
                self._write(transform(self.read(days)), snapshot)

    def _write(
        self, rows: DataFrame, snapshot: Snapshot, days: Collection[str] | None = None
    ) -> list[str]:
        """Write the rows, register their partitions in the snapshot, and return the written paths."""
        writer = rows.withColumn(WRITE_NO, F.lit(snapshot.last)).write.partitionBy(
            *DAY_PARTITION_SCHEMA.names, WRITE_NO
        )
        writer.mode("append").option(
            "maxRecordsPerFile", self.records_per_file
        ).parquet(self._records.uri)
        patterns = (
            f"{day}/{WRITE_NO}={snapshot.last}" for day in days or [_DAY_PARTITION_GLOB]
        )
        written_paths = [
            path for pattern in patterns for path in self._records.find(pattern)
        ]
        for path in written_paths:
            snapshot.folders.setdefault(
                f"{_RECORDS}/{path.rpartition('/')[0]}", []
            ).append(snapshot.last)
        return written_paths

    def _set_faults_aside(self, lineage_df: DataFrame, write_partition: str) -> None:
        errors_df = explode_parse_errors(
            lineage_df.withColumnRenamed("faulty_line", "line").filter(
                F.col("line").isNotNull()
            )
        )
        errors_df.select(PARSE_ERROR_SCHEMA.names).hint("rebalance").write.parquet(
            self._quarantine.child(write_partition).uri
        )
