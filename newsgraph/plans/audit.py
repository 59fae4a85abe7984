"""Load audits: missing files, row count mismatches and ingestion latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.filenames import (
    FEED_INTERVAL_SECONDS,
    file_family,
    file_stamp,
    file_timestamp,
    is_record_file,
    is_translingual,
)
from newsgraph.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from newsgraph.functions.values import sum_or_zero
from newsgraph.sources.tables import Tables, read_articles, read_table


def reconcile_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the landing folder, the ledger and the record store, returning one row per file with its ``status``."""
    file_key = file_stamp().cast("bigint").alias("file_stamp"), is_translingual().alias(
        "translingual"
    )
    landed = (
        read_table(spark, tables, "landed_files")
        .filter(is_record_file())
        .select(*file_key, F.lit(1).alias("landed"))
    )
    ledger = (
        read_table(spark, tables, "load_ledger")
        .filter(is_record_file())
        .select(*file_key, "total_rows")
    )
    stored = read_articles(spark, tables).selectExpr(
        "record_id.file_stamp", "record_id.translingual", "1 AS stored"
    )
    status = F.expr("""
        CASE WHEN ledger_rows IS NULL THEN if(stored_rows = 0, 'not_loaded', 'not_in_ledger')
             WHEN stored_rows = 0 THEN 'no_records'
             ELSE if(stored_rows = ledger_rows, 'ok', 'count_differs') END
    """)
    return (
        landed.unionByName(ledger, allowMissingColumns=True)
        .unionByName(stored.dropna(), allowMissingColumns=True)
        .groupBy("file_stamp", "translingual")
        .agg(
            (F.count("landed") > 0).alias("landed"),
            F.max("total_rows").alias("ledger_rows"),
            sum_or_zero("stored").alias("stored_rows"),
        )
        .withColumn("status", status)
    )


def _find_gaps(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the gaps between consecutive (``first``, ``last``) intervals, in epoch seconds."""
    gap_start = (
        F.lag("last").over(
            Window.partitionBy("family", *partition_cols).orderBy("first")
        )
        + FEED_INTERVAL_SECONDS
    )
    gaps = intervals.select(
        "family",
        gap_start.alias("start"),
        (F.col("first") - FEED_INTERVAL_SECONDS).alias("end"),
    )
    return gaps.filter("start <= end")


def feed_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """The runs of quarter-hours for which a family's file is missing or empty, to plan backfills by.

    Gaps are sought within each day and between days, so no task sorts all the files of a family.
    """
    slots = (
        read_table(spark, tables, "landed_files")
        .filter(is_record_file() & (F.col("size_bytes") > 0))
        .select(
            file_family().alias("family"),
            F.unix_seconds(file_timestamp()).alias("first"),
        )
        .filter(F.col("first") % FEED_INTERVAL_SECONDS == 0)
        .withColumns(
            {"last": F.col("first"), "day": F.floor(F.col("first") / SECONDS_PER_DAY)}
        )
    )
    daily_bounds = slots.groupBy("family", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return (
        _find_gaps(slots, "day")
        .union(_find_gaps(daily_bounds))
        .selectExpr(
            "family",
            "timestamp_seconds(start) AS gap_start",
            "timestamp_seconds(end) AS gap_end",
            f"(end - start) DIV {FEED_INTERVAL_SECONDS} + 1 AS missing_files",
        )
    )


def ledger_daily_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate files, records, size and latency per family and day, plus a grand total with null family and day."""
    load_delay = seconds_between("file_ts", "loaded_at")
    return (
        read_table(spark, tables, "load_ledger")
        .withColumn("file_day", utc_date("file_ts"))
        .groupingSets([["translingual", "file_day"], []], "translingual", "file_day")
        .agg(
            F.count("*").alias("files"),
            F.sum("total_rows").alias("records"),
            F.sum("size_mb").alias("size_mb"),
            F.avg(seconds_between("file_ts", "downloaded_at")).alias(
                "avg_download_seconds"
            ),
            F.avg(load_delay).alias("avg_load_seconds"),
            F.max(load_delay).alias("max_load_seconds"),
            F.count_if(load_delay > FEED_INTERVAL_SECONDS).alias("late_files"),
        )
    )
