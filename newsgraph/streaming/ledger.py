"""Streaming upserts from the staging table into the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.schema import LEDGER_ENTRY_SCHEMA, LONG, concat_schemas, struct
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.ledger import PRECEDENCE_COLUMNS
from newsgraph.sources.tables import read_table
from newsgraph.sources.versioned import VersionedTable
from newsgraph.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_stream,
)

LEDGER_ENTRY_WITH_COUNT = concat_schemas(
    LEDGER_ENTRY_SCHEMA, struct(staged_entries=LONG)
)


def _get_latest_entry_per_file(
    entries_df: DataFrame, staged_count_agg: Column
) -> DataFrame:
    latest_entry = F.max(F.struct(*PRECEDENCE_COLUMNS, "file_ts")).alias("latest")
    merged_df = entries_df.groupBy("file_name").agg(
        latest_entry, staged_count_agg.alias("staged_entries")
    )
    return merged_df.select("file_name", "latest.*", "staged_entries")


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming staged entries into the ledger at ``output``, which is initialized from the published ledger.

    The stream emits running counts and the merge takes the maximum, so replaying a micro-batch is idempotent.
    """
    root = output_folder(spark, output)
    ledger = VersionedTable(root, LEDGER_ENTRY_WITH_COUNT)
    if not ledger.folders():
        ledger.replace(
            read_table(spark, data_dir, "load_ledger").selectExpr(
                "*", "0L AS staged_entries"
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.replace(
            _get_latest_entry_per_file(
                batch_df.unionByName(ledger.read()), F.max("staged_entries")
            )
        )

    staged_df = _get_latest_entry_per_file(
        read_table_stream(spark, data_dir, "ledger_staging", pace), F.count("*")
    )
    run_stream(
        staged_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        root,
        pace,
    )
    return ledger.read().select(
        "file_name", "loaded_at", "total_rows", "staged_entries"
    )
