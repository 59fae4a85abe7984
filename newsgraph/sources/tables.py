"""Readers for the jobs' input tables."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsgraph import schema
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.versioned import empty_frame

# A directory of Parquet files or directories named ``<table>.parquet``, or a mapping of table name to DataFrame.
Tables = str | Mapping[str, DataFrame]

TABLE_SCHEMAS = {
    "articles": schema.RECORD_SCHEMA,
    "feed_lines": schema.FEED_LINE_SCHEMA,
    "landed_files": schema.LANDED_FILE_SCHEMA,
    "load_ledger": schema.LEDGER_ENTRY_SCHEMA,
    "ledger_staging": schema.LEDGER_ENTRY_SCHEMA,
    "feed_listing": schema.LISTING_LINE_SCHEMA,
    "codebook_lines": schema.CODEBOOK_LINE_SCHEMA,
    "saved_searches": schema.SEARCH_CONDITION_SCHEMA,
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 256 * 1024


def read_table(
    spark: SparkSession, tables: Tables, name: str, spread: bool = False
) -> DataFrame:
    """Read a table using its schema from :data:`TABLE_SCHEMAS`."""
    return read_columns(spark, tables, name, TABLE_SCHEMAS[name], spread)


def read_columns(
    spark: SparkSession,
    tables: Tables,
    name: str,
    read_schema: StructType,
    spread: bool,
) -> DataFrame:
    """Read the columns in ``read_schema`` from a table.

    Each Parquet row group is read by a single task. Compute-heavy jobs can set ``spread`` to repartition the input.
    The shuffle only happens if the table has too few row groups to keep half of the cores busy.
    """
    if isinstance(tables, Mapping):
        return tables[name].select(read_schema.names)
    folder = Folder(spark, f"{tables}/{name}.parquet")
    df = spark.read.schema(read_schema).parquet(folder.uri)
    if not spread:
        return df
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = list(islice(filter(None, folder.file_sizes()), num_cores))
    estimated_row_groups = sum(1 + size // _ROW_GROUP_BYTES for size in file_sizes)
    num_partitions = min(num_cores, sum(file_sizes) // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * estimated_row_groups
        else df
    )


def _has_table(spark: SparkSession, tables: Tables, name: str) -> bool:
    return (
        name in tables
        if isinstance(tables, Mapping)
        else Folder(spark, tables).has(f"{name}.parquet")
    )


def read_or_empty(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return (
        read_table(spark, tables, name)
        if _has_table(spark, tables, name)
        else empty_frame(spark, TABLE_SCHEMAS[name])
    )


def read_articles(
    spark: SparkSession, tables: Tables, spread: bool = False
) -> DataFrame:
    """Read the ``articles`` table of typed records."""
    return read_table(spark, tables, "articles", spread)


def available_tables(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """Return the tables in :data:`TABLE_SCHEMAS` that exist, keyed by name."""
    return {
        name: read_table(spark, tables, name)
        for name in TABLE_SCHEMAS
        if _has_table(spark, tables, name)
    }


def register_views(spark: SparkSession, tables: Tables) -> None:
    """Register each table as a temporary view. DataFrames passed in directly keep any extra columns."""
    for name, df in (
        tables if isinstance(tables, Mapping) else available_tables(spark, tables)
    ).items():
        df.createOrReplaceTempView(name)
