"""Streaming ingestion of record files. Processed files are tracked by the checkpoint instead of the ledger."""

from pyspark.sql import DataFrame

from newsgraph.functions.filenames import validate_period
from newsgraph.plans.ingest import to_records
from newsgraph.sources.landing import stream_landed_lines
from newsgraph.sources.store import RecordStore
from newsgraph.streaming.runner import AVAILABLE_NOW, CHECKPOINT_DIR, Pace, run_stream


def ingest_landing_folder(
    store: RecordStore,
    landing_dir: str,
    period: str = "daily",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Ingest every line of the record files in ``landing_dir`` exactly once, even across restarts.

    The store commits each micro-batch ID together with its records, so replayed batches are skipped.
    """
    validate_period(period)
    if store.log.snapshot().batch_id >= 0 and not store.root.has(CHECKPOINT_DIR):
        raise FileNotFoundError(
            f"{store.root.uri} has lost its {CHECKPOINT_DIR}, so new files cannot be told from old ones"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(to_records(batch_df, period), batch_id)

    lines_df = stream_landed_lines(store.root.spark, landing_dir, pace.files_per_batch)
    run_stream(lines_df.writeStream.foreachBatch(write_batch), store.root, pace)
