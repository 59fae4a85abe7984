"""News outlet reports: profiles, publication lag and the link graph."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.times import seconds_between, utc_day_number
from newsgraph.functions.values import (
    distinct_values,
    empty_as_null,
    finite_tone,
    non_empty,
)
from newsgraph.operators.ranks import top_value_by_weight, values_at_ranks
from newsgraph.sources.tables import Tables, read_articles


def _read_outlet_records(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_articles(spark, tables).filter(non_empty("source_name"))


def source_profiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each outlet's volume, active period, exact median tone, share of translated records and top theme."""
    records = _read_outlet_records(spark, tables)
    activity = (
        records.groupBy("source_name", utc_day_number("published_at").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if("record_id.translingual").alias("translated"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
        .groupBy("source_name")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("day").alias("active_days"),
            (F.sum("translated") / F.sum("records")).alias("translated_share"),
        )
    )
    document_counts = records.groupBy("source_name").agg(
        F.count_distinct(empty_as_null("doc_id")).alias("documents")
    )
    median_ranks = {
        "low": lambda n: F.ceil(n / 2),
        "high": lambda n: F.floor(n / 2) + 1,
    }
    median_bounds = values_at_ranks(
        records.withColumn("tone", finite_tone()), "source_name", "tone", median_ranks
    )
    top_themes = (
        records.select(
            "source_name", F.explode(distinct_values("themes_v1")).alias("theme")
        )
        .groupBy("source_name", "theme")
        .count()
        .groupBy("source_name")
        .agg(top_value_by_weight("theme", "count").alias("top_theme"))
    )
    return (
        activity.join(document_counts, "source_name")
        .join(median_bounds, "source_name", "left")
        .join(top_themes, "source_name", "left")
        .selectExpr(
            "source_name",
            "records",
            "documents",
            "first_seen",
            "last_seen",
            "active_days",
            "low / 2 + high / 2 AS median_tone",
            "translated_share",
            "top_theme",
        )
    )


def publication_lag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each outlet's publication-to-feed lag in seconds: exact median, 90th percentile and maximum."""
    lags = (
        _read_outlet_records(spark, tables)
        .select(
            "source_name",
            seconds_between("extras.pub_timestamp", "published_at").alias("lag"),
        )
        .dropna()
    )
    is_valid = F.col("lag") >= 0
    totals = lags.groupBy("source_name").agg(
        F.count("*").alias("records"),
        F.count_if(~is_valid).alias("future_dated"),
        F.max(F.when(is_valid, F.col("lag"))).alias("max_seconds"),
    )
    ranks = {
        "median_seconds": lambda n: F.ceil(n / 2),
        "p90_seconds": lambda n: F.ceil(9 * n / 10),
    }
    return totals.join(
        values_at_ranks(lags.filter(is_valid), "source_name", "lag", ranks),
        "source_name",
        "left",
    ).select("source_name", "records", "future_dated", *ranks, "max_seconds")


def _ascii_lower(column: str) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the Unicode version or locale."""
    translated = F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return (
        F.when(F.octet_length(column) == F.length(column), F.lower(column))
        .otherwise(translated)
        .alias(column)
    )


def source_link_graph(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the edges from outlets to external hosts, with link counts and a flag for reciprocal links."""
    outlet_host = F.regexp_replace("source_name", r"^(?i:www\.)", "")
    linked_hosts = F.regexp_extract_all(
        "extras.links", F.lit(r"(?:^|;)(?i:https?://(?:www\.)?)([^/?#:;]*)"), 1
    )
    host_pair_window = Window.partitionBy(
        F.least("from_host", "to_host"), F.greatest("from_host", "to_host")
    )
    return (
        _read_outlet_records(spark, tables)
        .filter(non_empty("extras.links"))
        .withColumn("from_host", outlet_host)
        .withColumn("to_host", F.explode(linked_hosts))
        .select(_ascii_lower("from_host"), _ascii_lower("to_host"), "doc_id")
        .filter(
            non_empty("from_host")
            & non_empty("to_host")
            & (F.col("from_host") != F.col("to_host"))
        )
        .groupBy("from_host", "to_host")
        .agg(
            F.count("*").alias("links"),
            F.count_distinct(empty_as_null("doc_id")).alias("documents"),
        )
        .withColumn("is_mutual", F.count("*").over(host_pair_window) == 2)
    )
