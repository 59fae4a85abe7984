"""Quote analytics: speaker attribution, propagation across sources and story clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.offsets import nearest_mentions
from newsgraph.functions.times import MICROS_PER_DAY, micros_between
from newsgraph.functions.values import (
    distinct_values,
    empty_as_null,
    has_publication_time,
    non_empty,
)
from newsgraph.operators.components import connected_components
from newsgraph.operators.materialise import materialise, materialise_with_stats
from newsgraph.operators.skew import join_lookup
from newsgraph.sources.tables import Tables, read_articles


def _explode_quotes(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns,
        F.explode(distinct_values("quotations.quote_text")).alias("quote_text")
    )


def quote_attribution(
    spark: SparkSession, tables: Tables, max_gap: int = 500
) -> DataFrame:
    """Attribute each quote to the nearest preceding person mention within ``max_gap`` characters."""
    nearest_persons = nearest_mentions("quotations.char_offset", "persons_v2", "person")
    quotations = F.arrays_zip(
        "quotations.quote_text", nearest_persons["before"].alias("person")
    )
    speaker = F.when(
        F.col("quotation.person.gap") <= max_gap, F.col("quotation.person")
    )
    return (
        read_articles(spark, tables)
        .filter(F.array_size("quotations.quote_text") > 0)
        .select(
            "record_id",
            "doc_id",
            F.posexplode(quotations).alias("position", "quotation"),
        )
        .filter(non_empty("quotation.quote_text"))
        .select(
            "record_id",
            "doc_id",
            (F.col("position") + 1).alias("quote_no"),
            "quotation.quote_text",
            speaker["label"].alias("speaker"),
            speaker["gap"].cast("int").alias("gap_chars"),
        )
    )


def quote_spread(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the first source of each multi-source quote, and count its sources overall and in the first 24 hours."""
    articles_df = read_articles(spark, tables).filter(
        has_publication_time() & non_empty("source_name")
    )
    quotes_df = _explode_quotes(articles_df, "source_name", "doc_id", "published_at")
    quote_sources_df = materialise(
        quotes_df.groupBy("quote_text", "source_name").agg(
            F.min("published_at").alias("taken_up"),
            F.max("published_at").alias("last_seen"),
        )
    )
    multi_source_quotes = materialise_with_stats(
        quote_sources_df.groupBy("quote_text")
        .agg(F.min("taken_up").alias("first_seen"), F.count("*").alias("sources"))
        .filter("sources > 1")
    )
    spread_df = (
        join_lookup(quote_sources_df, multi_source_quotes, ["quote_text"])
        .groupBy("quote_text", "sources", "first_seen")
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.min(
                F.when(F.col("taken_up") == F.col("first_seen"), F.col("source_name"))
            ).alias("first_source"),
            F.count_if(
                micros_between("first_seen", "taken_up") <= MICROS_PER_DAY
            ).alias("sources_first_day"),
        )
    )
    document_counts_df = quotes_df.groupBy("quote_text").agg(
        F.count_distinct(empty_as_null("doc_id")).alias("documents")
    )
    return spread_df.join(document_counts_df, "quote_text").select(
        "quote_text",
        "sources",
        "documents",
        "first_seen",
        "last_seen",
        "first_source",
        "sources_first_day",
    )


def story_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster documents connected by shared quotes into stories, using the minimum ``doc_id`` as the story ID.

    Connected components run on a graph of quotes: each document adds edges from its lexicographically smallest quote
    to the others. This avoids generating document pairs, and a quote is one node however many documents contain it.
    """
    quotes_df = _explode_quotes(
        read_articles(spark, tables).filter(non_empty("doc_id")), "doc_id"
    )
    documents_df = materialise(
        quotes_df.groupBy("doc_id").agg(
            F.min("quote_text").alias("node"),
            (F.min("quote_text") != F.max("quote_text")).alias("has_several"),
        )
    )
    edges_df = join_lookup(
        quotes_df, documents_df.filter("has_several"), ["doc_id"]
    ).select("node", "quote_text")
    components_df = connected_components(edges_df.toDF("first", "second"))
    node_stats_df = materialise(
        documents_df.groupBy("node")
        .agg(F.min("doc_id").alias("least_doc"), F.count("*").alias("documents"))
        .join(components_df, "node", "left")
    )
    component_stats_df = (
        node_stats_df.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("least_doc").alias("story_id"), F.sum("documents").alias("story_size")
        )
    )
    stories_df = join_lookup(
        node_stats_df, component_stats_df, ["component"], "left"
    ).selectExpr(
        "node",
        "nvl(story_id, least_doc) AS story_id",
        "nvl(story_size, documents) AS story_size",
    )
    return join_lookup(
        documents_df, stories_df.filter("story_size > 1"), ["node"], "left"
    ).selectExpr(
        "doc_id",
        "nvl(story_id, doc_id) AS story_id",
        "nvl(story_size, 1) AS story_size",
    )
