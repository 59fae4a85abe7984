"""Find the files pending ingestion and group them into batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import (
    BATCH_KEY_DIGITS,
    batch_key,
    file_family,
    is_record_file,
)
from newsgraph.sources.tables import Tables, read_or_empty, read_table


def pending_files(
    files: DataFrame, published: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return record files with no ledger entry, checking the staged entries if the published ledger is empty."""
    ledger = staged.select("file_name").distinct() if published.isEmpty() else published
    return files.filter(is_record_file()).join(ledger, "file_name", "anti")


def plan_batches(pending: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Group files by period, batch key and family. A batch never spans more than one day of one family."""
    batch_keys = [F.struct(F.lit(period), batch_key(period)) for period in periods]
    return (
        pending.select(
            "*", F.inline(F.array(*batch_keys)).alias("batch_period", "batch_key")
        )
        .groupBy("batch_period", "batch_key", file_family().alias("family"))
        .agg(
            F.sort_array(F.collect_list("file_name")).alias("file_names"),
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


def plan_ingest_batches(
    spark: SparkSession,
    tables: Tables,
    periods: Sequence[str] = tuple(BATCH_KEY_DIGITS),
) -> DataFrame:
    """Return the batches the pending files would be loaded in, for each batch period."""
    published, staged = (
        read_or_empty(spark, tables, name) for name in ("load_ledger", "ledger_staging")
    )
    return plan_batches(
        pending_files(read_table(spark, tables, "landed_files"), published, staged),
        periods,
    )
