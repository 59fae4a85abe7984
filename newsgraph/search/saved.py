"""Saved searches: sets of (``kind``, ``term``) conditions that must all match the same record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.mentions import MENTION_LISTS, mention_terms
from newsgraph.functions.values import empty_as_null, finite_tone
from newsgraph.operators.lists import explode_by_kind
from newsgraph.operators.skew import join_lookup
from newsgraph.sources.tables import Tables, read_articles, read_table

# Ordered from most selective (few records per term) to least selective.
_KINDS_BY_SELECTIVITY = ("person", "org", "name", "place", "theme")


def match_searches(
    records_df: DataFrame, conditions_df: DataFrame, *columns: str
) -> DataFrame:
    """Return ``search_id`` and ``columns`` for each matching (record, search) pair.

    Records are joined on the most selective condition of each search, and the rest are applied as a row-level filter.
    This needs no record ID and no aggregation over records, so ``records_df`` may be a streaming DataFrame.
    """
    selectivity_rank = F.array_position(
        F.lit(list(_KINDS_BY_SELECTIVITY)), F.col("kind")
    )
    required_terms = (
        F.collect_set(
            F.when(F.col("kind") == kind, F.coalesce("term", F.lit("")))
        ).alias(f"{kind}_needs")
        for kind in MENTION_LISTS
    )
    # A condition of an unknown kind ranks first and becomes the join key, so its search correctly matches nothing.
    searches_df = conditions_df.groupBy("search_id").agg(
        F.min(F.struct(selectivity_rank, "kind", "term")).alias("rarest"),
        *required_terms,
    )
    term_columns = {kind: f"{kind}_terms" for kind in MENTION_LISTS}
    terms_df = records_df.select(
        *columns,
        *(mention_terms(kind).alias(name) for kind, name in term_columns.items()),
    )
    candidates_df = join_lookup(
        explode_by_kind(terms_df, term_columns, "term"),
        searches_df.select("rarest.kind", "rarest.term", "*").drop("rarest"),
        ["kind", "term"],
    )
    predicates = (
        f"(size({kind}_needs) = 0 OR size(array_except({kind}_needs, {name})) = 0)"
        for kind, name in term_columns.items()
    )
    return candidates_df.filter(" AND ".join(predicates)).select("search_id", *columns)


def run_saved_searches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the record count, distinct source count, latest match time and mean tone per search in one scan."""
    conditions_df = read_table(spark, tables, "saved_searches")
    records_df = read_articles(spark, tables, spread=True).withColumn(
        "tone", finite_tone()
    )
    totals_df = (
        match_searches(records_df, conditions_df, "source_name", "published_at", "tone")
        .groupBy("search_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(empty_as_null("source_name")).alias("sources"),
            F.max("published_at").alias("latest_at"),
            F.avg("tone").alias("avg_tone"),
        )
    )
    return (
        conditions_df.select("search_id")
        .distinct()
        .join(totals_df, "search_id", "left")
        .fillna(0, ["records", "sources"])
    )
