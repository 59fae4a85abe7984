"""Helpers for reading tables as streams, running streaming queries and writing their results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from newsgraph.settings import is_local, shuffle_partitions, with_defaults
from newsgraph.sources.commits import WRITE_NO
from newsgraph.sources.filesystem import Folder, output_folder
from newsgraph.sources.landing import stream_options
from newsgraph.sources.tables import TABLE_SCHEMAS
from newsgraph.sources.versioned import VersionedTable, read_folders, read_published

# There is no watermark by default, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

CHECKPOINT_DIR = "_progress"
UPDATES_PER_REWRITE = 32


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. By default a stream processes all available files in one batch, then stops.

    With an ``interval`` such as ``"5 minutes"`` it polls for new files until the application is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, pace: Pace
) -> DataFrame:
    """Read an input table as a stream that picks up Parquet files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **stream_options(pace.files_per_batch)
    )
    # The file source requires a directory or a glob. A glob also works when the table is a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def run_stream(writer: DataStreamWriter, root: Folder, pace: Pace) -> None:
    """Run a streaming query, resuming from the checkpoint stored alongside its output under ``root``."""
    spark = root.spark
    num_cores = root.spark.sparkContext.defaultParallelism
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    # Each shuffle partition has its own state store, and adaptive query execution cannot coalesce them.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            num_cores if is_local(spark) else shuffle_partitions(spark)
        )
    }
    # Cap listing parallelism, or Spark launches one task per file in a micro-batch just to look up its size.
    with with_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)},
    ):
        with with_defaults(spark, _ROCKSDB_STATE_STORE_CONF | shuffle_conf):
            query = (
                writer.option("checkpointLocation", root.child(CHECKPOINT_DIR).uri)
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key.

    An upsert only appends the changed rows and readers select the latest, so its cost does not grow with the table.
    The updates are periodically compacted by rewriting the table. Upserts are idempotent.
    """

    def __init__(self, root: Folder, schema: StructType, key: Sequence[str]):
        self._table = VersionedTable(root, schema)
        self._key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self._table.folders()
        columns = self._table.schema.names
        df = read_folders(self._table.root, self._table.schema, folders)
        if len(folders) > 1:
            values = F.struct(
                *(column for column in columns if column not in self._key)
            )
            df = (
                df.groupBy(self._key)
                .agg(F.max_by(values, WRITE_NO).alias("row"))
                .select(*self._key, "row.*")
            )
        return df.select(columns)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or update rows. Keys must be unique within ``updates_df``."""
        self._table.append(updates_df)
        if len(self._table.folders()) > UPDATES_PER_REWRITE:
            self._table.replace(self.read())


def read_upsert_table(
    spark: SparkSession, output: str, key: Sequence[str]
) -> DataFrame:
    """Read the latest row per ``key`` from the table at ``output``, even while its stream is still running."""
    return UpsertTable(
        Folder(spark, output), read_published(spark, output).schema, key
    ).read()


def run_append_stream(
    aggregated_df: DataFrame, output: str | None, pace: Pace
) -> DataFrame:
    """Append each micro-batch of aggregation updates to the table at ``output`` exactly once, and return its rows."""
    root = output_folder(aggregated_df.sparkSession, output)
    table = VersionedTable(root, aggregated_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.log.has_stored(batch_id):
            # A replayed micro-batch must still be evaluated to update the aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch_id)

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch),
        root,
        pace,
    )
    return table.read()


def run_upsert_stream(
    aggregated_df: DataFrame, key: Sequence[str], output: str | None, pace: Pace
) -> DataFrame:
    """Write a streaming aggregation to the :class:`UpsertTable` at ``output``, and return the table's rows."""
    root = output_folder(aggregated_df.sparkSession, output)
    table = UpsertTable(root, aggregated_df.schema, key)
    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: table.upsert(df)
        ),
        root,
        pace,
    )
    return table.read()
