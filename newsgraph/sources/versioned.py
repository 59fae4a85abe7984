"""Versioned Parquet tables that can be overwritten without affecting concurrent readers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsgraph.schema import INT, concat_schemas, struct
from newsgraph.sources.commits import WRITE_GLOB, WRITE_NO, CommitLog, write_number
from newsgraph.sources.filesystem import Folder, OwnFolder, output_folder


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {c.dataType.simpleString()}) {c.name}" for c in schema)
        )
        .limit(0)
    )


def read_folders(
    root: Folder, schema: StructType, folder_names: Iterable[str]
) -> DataFrame:
    """Read the given folders under ``root``, including the write number as a column."""
    schema = concat_schemas(schema, struct(**{WRITE_NO: INT}))
    uris = [root.child(name).uri for name in folder_names]
    if not uris:
        return empty_frame(root.spark, schema)
    return (
        root.spark.read.schema(schema)
        .option("basePath", root.uri)
        .parquet(*uris)
        .selectExpr(*schema.names)
    )


class VersionedTable:
    """A table stored as one folder per write. It reads as empty until the first write."""

    def __init__(
        self, root: Folder, schema: StructType, partition_by: Sequence[str] = ()
    ):
        self.root = root
        self.schema = schema
        self.partition_by = list(partition_by)
        self.log = CommitLog(root)
        self._own_writes: dict[int, OwnFolder] = {}

    def folders(self) -> list[str]:
        """Return the names of the plain Parquet folders in the current snapshot."""
        folder_names = (
            f"{WRITE_NO}={write_no}" for write_no in self.log.snapshot().writes()
        )
        return [name for name in folder_names if self.root.has(name)]

    def superseded(self) -> list[str]:
        """Return the URIs of obsolete folders, which the owner can delete once all their readers have finished."""
        snapshot = self.log.snapshot()
        obsolete = {*range(snapshot.first), *snapshot.abandoned}
        return [
            self.root.child(name).uri
            for name in self.root.find(WRITE_GLOB)
            if write_number(name) in obsolete
        ]

    def own_superseded(self) -> list[str]:
        """Return the URIs of superseded folders written by this instance."""
        first_active = self.log.snapshot().first
        return [
            folder.uri
            for write_no, folder in self._own_writes.items()
            if write_no < first_active
        ]

    def remove_own_superseded(self) -> None:
        """Delete the folders listed by :meth:`own_superseded`."""
        first_active = self.log.snapshot().first
        for write_no in [
            write_no for write_no in self._own_writes if write_no < first_active
        ]:
            self._own_writes.pop(write_no).remove()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return read_folders(self.root, self.schema, self.folders()).drop(WRITE_NO)

    def read_last_write(self) -> DataFrame:
        """Read the rows from the most recent write."""
        return read_folders(self.root, self.schema, self.folders()[-1:]).drop(WRITE_NO)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows and record the micro-batch ID, if given, in the commit."""
        with self.log.commit(batch_id=batch_id) as snapshot:
            self._write(rows, snapshot.last)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self.log.commit(replaces_all=True) as snapshot:
            self._write(rows, snapshot.last)

    def clear(self) -> None:
        """Truncate the table."""
        with self.log.commit(replaces_all=True):
            pass

    def _write(self, rows: DataFrame, write_no: int) -> None:
        folder = self._own_writes[write_no] = OwnFolder(
            self.root, f"{WRITE_NO}={write_no}", reserved=True
        )
        rows.selectExpr(*self.schema.names).write.partitionBy(self.partition_by).mode(
            "append"
        ).parquet(folder.uri)


def publish(rows: DataFrame, output: str | None) -> DataFrame:
    """Overwrite the versioned table at ``output`` (or a scratch table) with ``rows`` and return the written rows."""
    table = VersionedTable(output_folder(rows.sparkSession, output), rows.schema)
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, uri: str) -> DataFrame:
    """Read the current snapshot of a table written by :func:`publish`."""
    root = Folder(spark, uri)
    writes = CommitLog(root).snapshot().writes()
    if not writes:
        raise FileNotFoundError(f"nothing has been published at {uri}")
    return spark.read.parquet(
        *(root.child(f"{WRITE_NO}={write_no}").uri for write_no in writes)
    )
