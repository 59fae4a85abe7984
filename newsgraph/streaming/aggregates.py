"""Streaming aggregations over the feed.

By default late rows are never dropped, so results do not depend on arrival order. The windowed aggregations accept a
``max_lateness`` watermark delay such as ``"30 days"``, after which a window is final and its state is evicted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import (
    PERIOD_SECONDS,
    file_family,
    file_timestamp,
    is_record_file,
)
from newsgraph.functions.values import (
    distinct_values,
    finite_tone,
    has_publication_time,
    non_empty,
)
from newsgraph.parsing.records import has_all_fields
from newsgraph.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_upsert_stream,
    read_table_stream,
)


def _with_optional_watermark(
    df: DataFrame, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    return df.withWatermark(event_time_col, max_lateness) if max_lateness else df


def stream_period_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_lateness: str | None = None,
) -> DataFrame:
    """Count lines per file family in 15-minute, hourly and daily windows, using the timestamp in the file name."""
    lines_df = (
        read_table_stream(spark, data_dir, "feed_lines", pace)
        .filter(is_record_file())
        .select(
            file_family().alias("family"),
            file_timestamp().alias("file_ts"),
            (~has_all_fields()).alias("is_corrupt"),
        )
    )
    epoch_seconds = F.unix_seconds("file_ts")
    windows = (
        F.struct(
            F.lit(period),
            F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, period_seconds)),
        )
        for period, period_seconds in PERIOD_SECONDS.items()
    )
    key_cols = ["batch_period", "window_start", "family"]
    # Shorter windows nest within the daily window, so one aggregation covers all periods and evicts them together.
    counts_df = (
        _with_optional_watermark(lines_df, "file_ts", max_lateness)
        .select("*", F.inline(F.array(*windows)).alias("batch_period", "window_start"))
        .groupBy(F.window("file_ts", "1 day"), *key_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_corrupt").alias("corrupt_lines"),
        )
    )
    return run_upsert_stream(counts_df.drop("window"), key_cols, output, pace)


def stream_theme_tone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_lateness: str | None = None,
) -> DataFrame:
    """Compute the record count and average tone per theme over 24-hour windows that slide every six hours."""
    articles_df = read_table_stream(spark, data_dir, "articles", pace).filter(
        has_publication_time()
    )
    theme_stats_df = (
        _with_optional_watermark(
            articles_df.select(
                "published_at", "themes_v1", finite_tone().alias("tone")
            ),
            "published_at",
            max_lateness,
        )
        .withColumn("theme", F.explode(distinct_values("themes_v1")))
        .groupBy(F.window("published_at", "24 hours", "6 hours"), "theme")
        .agg(F.count("*").alias("records"), F.avg("tone").alias("avg_tone"))
        .selectExpr("window.start AS window_start", "theme", "records", "avg_tone")
    )
    return run_upsert_stream(theme_stats_df, ["window_start", "theme"], output, pace)


def stream_document_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per document with its first and last publication times, record count and latest title."""
    title = F.col("extras.title")
    latest_first_key = F.struct(
        -F.unix_micros("published_at"), title.isNull(), title.alias("title")
    )
    doc_summary_df = (
        read_table_stream(spark, data_dir, "articles", pace)
        .filter(has_publication_time() & non_empty("doc_id"))
        .groupBy("doc_id")
        .agg(
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
            F.count("*").alias("records"),
            F.min(latest_first_key)["title"].alias("latest_title"),
        )
    )
    return run_upsert_stream(doc_summary_df, ["doc_id"], output, pace)
