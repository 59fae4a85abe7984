"""Theme analytics: coverage volume, tone and reach over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.mentions import mention_terms
from newsgraph.functions.times import utc_date, utc_day_number, utc_week_start
from newsgraph.functions.values import (
    distinct_values,
    finite_tone,
    has_publication_time,
    non_empty,
)
from newsgraph.operators.lists import explode_with_first_flag
from newsgraph.operators.pairs import TILE_LENGTH, expand_tiles, generate_tiles
from newsgraph.sources.tables import Tables, read_articles

SPIKE_DAYS = 7

# Sketches of 2^14 buckets have a standard error of 0.8 percent, and are nearly exact for small counts.
SKETCH_BITS = 14


def daily_theme_tone(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute record and mention counts, tone and share of daily records per day and theme."""
    articles_df = (
        read_articles(spark, tables)
        .filter(has_publication_time())
        .withColumn("day_utc", utc_date("published_at"))
    )
    article_themes_df = articles_df.select(
        "day_utc", finite_tone().alias("tone"), F.col("themes_v2.theme").alias("themes")
    )
    record_tone = F.when(F.col("is_first"), F.col("tone"))
    theme_stats_df = (
        explode_with_first_flag(article_themes_df, "themes", "theme")
        .filter(non_empty("theme"))
        .groupBy("day_utc", "theme")
        .agg(
            F.count_if("is_first").alias("records"),
            F.count("*").alias("mentions"),
            F.avg(record_tone).alias("avg_tone"),
            F.count_if(record_tone < 0).alias("negative_records"),
        )
    )
    daily_counts_df = articles_df.groupBy("day_utc").count()
    return theme_stats_df.join(daily_counts_df, "day_utc").select(
        *theme_stats_df.columns, (F.col("records") / F.col("count")).alias("day_share")
    )


def theme_spikes(
    spark: SparkSession, tables: Tables, factor: float = 3, min_records: int = 3
) -> DataFrame:
    """Detect days when a theme's record count is at least ``factor`` times its average over the previous 7 days.

    The table's first week is excluded because its lookback window is incomplete.
    """
    articles_df = (
        read_articles(spark, tables)
        .filter(has_publication_time())
        .withColumn("day", utc_day_number("published_at"))
    )
    lookback_window = (
        Window.partitionBy("theme").orderBy("day").rangeBetween(-SPIKE_DAYS, -1)
    )
    weekly_rate = SPIKE_DAYS * F.col("records")
    return (
        articles_df.select(
            "day", F.explode(distinct_values("themes_v1")).alias("theme")
        )
        .groupBy("theme", "day")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "prior_records",
            F.coalesce(F.sum("records").over(lookback_window), F.lit(0)),
        )
        .filter(F.col("day") >= articles_df.agg(F.min("day") + SPIKE_DAYS).scalar())
        .filter(
            (F.col("records") >= min_records)
            & (weekly_rate >= factor * F.col("prior_records"))
        )
        .select(
            "theme",
            F.date_from_unix_date("day").alias("day_utc"),
            "records",
            "prior_records",
            F.try_divide(weekly_rate, "prior_records").alias("spike_ratio"),
        )
    )


def approx_theme_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct documents, sources and people per theme, weekly and overall (null ``week_start``).

    Records are aggregated into weekly HyperLogLog sketches, which are merged to produce the overall counts.
    """

    def hash_non_empty(column: str) -> Column:
        return F.when(non_empty(column), F.xxhash64(column))

    articles_df = (
        read_articles(spark, tables, spread=True)
        .filter(has_publication_time())
        .select(
            utc_week_start("published_at").alias("week_start"),
            hash_non_empty("doc_id").alias("document"),
            hash_non_empty("source_name").alias("source"),
            distinct_values("themes_v1").alias("themes"),
            F.transform(
                mention_terms("person"), lambda person: F.xxhash64(person)
            ).alias("people"),
            (F.array_size("persons_v2.person") > TILE_LENGTH).alias("is_crowded"),
        )
    )
    # Tile and deduplicate the few oversized person arrays separately, so duplicate records are expanded only once.
    tiles_df = (
        articles_df.filter("is_crowded")
        .select("week_start", generate_tiles("themes", "people"))
        .distinct()
    )
    tiled_mentions_df = expand_tiles(tiles_df, within_one_list=False).toDF(
        "week_start", "theme", "person"
    )
    mentions_df = articles_df.withColumn("theme", F.explode("themes")).withColumn(
        "person", F.explode_outer(F.when(~F.col("is_crowded"), F.col("people")))
    )
    metric_columns = {"documents": "document", "sources": "source", "people": "person"}
    return (
        mentions_df.unionByName(tiled_mentions_df, allowMissingColumns=True)
        .groupBy("theme", "week_start")
        .agg(
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(metric)
                for metric, column in metric_columns.items()
            )
        )
        .groupingSets([["theme", "week_start"], ["theme"]], "theme", "week_start")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
                for metric in metric_columns
            )
        )
    )
