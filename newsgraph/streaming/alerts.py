"""Streaming alerts for documents that match a saved search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.values import non_empty
from newsgraph.search.saved import match_searches
from newsgraph.sources.tables import read_table
from newsgraph.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_append_stream,
    read_table_stream,
)


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write one timestamped alert per search and matching document, and return all alerts raised so far.

    Alerts are deduplicated using streaming state, so a repeated document does not raise a second alert. Saved
    searches are read when the stream starts.
    """
    key_cols = ["search_id", "doc_id"]
    articles_df = read_table_stream(spark, data_dir, "articles", pace).filter(
        non_empty("doc_id")
    )
    # Unlike dropDuplicates, an aggregation combines a heavily duplicated document map-side, before the shuffle.
    # In a stream, current_timestamp() is the micro-batch timestamp and stays the same if the batch is replayed.
    alerts_df = (
        match_searches(
            articles_df, read_table(spark, data_dir, "saved_searches"), "doc_id"
        )
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(key_cols)
        .agg(F.min("seen_at").alias("raised_at"), F.max("seen_at").alias("seen_at"))
        .filter("raised_at = seen_at")
        .drop("seen_at")
    )
    return run_append_stream(alerts_df, output, pace).select(key_cols)
