"""Reports on people in the news: coverage episodes, co-occurrence and graph analytics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.mentions import mention_terms
from newsgraph.functions.times import MICROS_PER_DAY, micros_between, utc_day_number
from newsgraph.functions.values import (
    empty_as_null,
    finite_tone,
    has_publication_time,
    mean_tone,
    non_empty,
    tone_totals,
)
from newsgraph.operators.materialise import materialise_with_stats
from newsgraph.operators.network import (
    breadth_first_search,
    page_rank,
    propagate_labels,
)
from newsgraph.operators.pairs import find_recurring_pairs
from newsgraph.operators.ranks import top_per_group
from newsgraph.operators.skew import join_lookup
from newsgraph.sources.tables import Tables, read_articles


def _read_documents_with_people(
    spark: SparkSession, tables: Tables, people: int
) -> DataFrame:
    return read_articles(spark, tables).filter(
        non_empty("doc_id") & (F.array_size("persons_v2.person") >= people)
    )


def _count_documents_per_person(spark: SparkSession, tables: Tables) -> DataFrame:
    return (
        _read_documents_with_people(spark, tables, people=1)
        .select("doc_id", F.explode(mention_terms("person")).alias("person"))
        .groupBy("person")
        .agg(F.count_distinct("doc_id").alias("all_documents"))
        .filter("all_documents > 1")
    )


def _build_cooccurrence_edges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build edges between people, weighted by shared document count. Single-document pairs are dropped as noise."""
    pairs = find_recurring_pairs(
        _read_documents_with_people(spark, tables, people=2), mention_terms("person")
    )
    return pairs.withColumnRenamed("documents", "weight")


def person_cooccurrence(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return pairs of people who co-occur in multiple documents, with the Jaccard index of their document sets."""
    document_counts = materialise_with_stats(_count_documents_per_person(spark, tables))
    pairs = _build_cooccurrence_edges(spark, tables).toDF(
        "person_a", "person_b", "documents"
    )
    for side in "ab":
        pairs = join_lookup(
            pairs,
            document_counts.named(f"person_{side}", f"documents_{side}"),
            [f"person_{side}"],
        )
    jaccard = "documents / (documents_a + documents_b - documents) AS jaccard"
    return pairs.selectExpr(
        "person_a", "person_b", "documents", "documents_a", "documents_b", jaccard
    )


def person_org_affinity(
    spark: SparkSession, tables: Tables, count: int = 3
) -> DataFrame:
    """Return the top co-occurring organisations for each person, with their share of that person's documents."""
    records = _read_documents_with_people(spark, tables, people=1).filter(
        F.array_size("orgs_v2.org") > 0
    )
    pairs = find_recurring_pairs(
        records, mention_terms("person"), mention_terms("org")
    ).toDF("person", "org", "documents")
    return (
        top_per_group(pairs, ["person"], [F.desc("documents"), "org"], count)
        .join(_count_documents_per_person(spark, tables), "person")
        .selectExpr(
            "person",
            "rank_no",
            "org",
            "documents",
            "documents / all_documents AS person_share",
        )
    )


def person_influence(
    spark: SparkSession, tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and weighted PageRank of each person in the co-occurrence graph."""
    return page_rank(
        _build_cooccurrence_edges(spark, tables), iterations, damping
    ).toDF("person", "neighbours", "influence")


def person_reach(
    spark: SparkSession, tables: Tables, origin: str = "Ilvane Torquessa"
) -> DataFrame:
    """Return everyone reachable from ``origin`` in the co-occurrence graph, with their hop count and predecessor."""
    return breadth_first_search(_build_cooccurrence_edges(spark, tables), origin).toDF(
        "person", "hops", "reached_via"
    )


def person_communities(
    spark: SparkSession, tables: Tables, iterations: int = 10
) -> DataFrame:
    """Detect communities in the co-occurrence graph using label propagation."""
    return propagate_labels(_build_cooccurrence_edges(spark, tables), iterations).toDF(
        "person", "community", "community_size"
    )


def coverage_episodes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionise each person's mentions into episodes separated by gaps of more than 24 hours.

    Such a gap cannot occur within a calendar day, so the window runs over one row per person per day. This keeps
    frequently mentioned people from skewing the window partitions.
    """
    mentions = (
        read_articles(spark, tables)
        .filter(has_publication_time())
        .select(
            F.explode(mention_terms("person")).alias("person"),
            utc_day_number("published_at").alias("day"),
            empty_as_null("source_name").alias("outlet"),
            F.col("published_at").alias("started_at"),
            F.col("published_at").alias("ended_at"),
            finite_tone().alias("tone"),
        )
    )
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    window = Window.partitionBy("person").orderBy("day")
    gap_micros = micros_between(F.lag("ended_at").over(window), "started_at")
    episodes = (
        mentions.groupBy("person", "day")
        .agg(*time_bounds)
        .withColumn("follows_silence", gap_micros > MICROS_PER_DAY)
        .select(
            "person",
            "day",
            (F.count_if("follows_silence").over(window) + 1)
            .cast("int")
            .alias("episode_no"),
        )
    )
    return (
        mentions.groupBy("person", "day", "outlet")
        .agg(*time_bounds, F.count("*").alias("records"), *tone_totals(F.col("tone")))
        .join(episodes, ["person", "day"])
        .groupBy("person", "episode_no")
        .agg(
            *time_bounds,
            F.sum("records").alias("records"),
            F.count_distinct("outlet").alias("sources"),
            mean_tone(),
        )
    )
