"""Coverage reports: feed volume, top entities, reported counts and mentions of future dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.mentions import mention_terms
from newsgraph.functions.times import utc_date
from newsgraph.functions.values import (
    distinct_values,
    empty_as_null,
    has_publication_time,
    non_empty,
    sum_or_zero,
)
from newsgraph.operators.lists import explode_by_kind
from newsgraph.operators.ranks import top_value_by_weight, top_per_group
from newsgraph.sources.tables import Tables, read_articles

ROLLUP_DIMENSIONS = ["day_utc", "translingual", "source_kind"]


def coverage_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count records, outlets, documents and words by day, feed type and source kind, with subtotals and a grand total.

    ``depth`` is the number of grouping dimensions and distinguishes subtotals from null values. A single rollup with
    both distinct counts would expand each record 12x, so outlets are pre-aggregated and rolled up separately.
    """
    records = read_articles(spark, tables).select(
        utc_date("published_at").alias("day_utc"),
        "record_id.translingual",
        "source_kind",
        empty_as_null("source_name").alias("source_name"),
        empty_as_null("doc_id").alias("doc_id"),
        "tone.word_count",
    )
    depth = (len(ROLLUP_DIMENSIONS) - F.bit_count(F.grouping_id())).alias("depth")
    outlet_rollup = (
        records.groupBy(*ROLLUP_DIMENSIONS, "source_name")
        .agg(F.count("*").alias("records"), F.sum("word_count").alias("words"))
        .rollup(ROLLUP_DIMENSIONS)
        .agg(
            depth,
            F.sum("records").alias("records"),
            F.count_distinct("source_name").alias("sources"),
            F.sum("words").alias("words"),
        )
    )
    document_rollup = records.rollup(ROLLUP_DIMENSIONS).agg(
        depth, F.count_distinct("doc_id").alias("documents")
    )
    return (
        outlet_rollup.unionByName(document_rollup, allowMissingColumns=True)
        .groupBy("depth", *ROLLUP_DIMENSIONS)
        .agg(
            *(
                sum_or_zero(metric).alias(metric)
                for metric in ("records", "sources", "documents", "words")
            )
        )
    )


def _read_documents_with_date(spark: SparkSession, tables: Tables) -> DataFrame:
    records = read_articles(spark, tables, spread=True).filter(
        has_publication_time() & non_empty("doc_id")
    )
    return records.withColumn("day_utc", utc_date("published_at"))


def top_entities_per_day(
    spark: SparkSession, tables: Tables, count: int = 10
) -> DataFrame:
    """Return each day's top people, organisations and places, ranked by distinct document count."""
    terms_by_kind = {kind: mention_terms(kind) for kind in ("person", "org", "place")}
    document_counts = (
        explode_by_kind(
            _read_documents_with_date(spark, tables), terms_by_kind, "entity"
        )
        .groupBy("day_utc", "kind", "entity")
        .agg(F.count_distinct("doc_id").alias("documents"))
    )
    top_entities = top_per_group(
        document_counts, ["day_utc", "kind"], [F.desc("documents"), "entity"], count
    )
    return top_entities.select("day_utc", "kind", "rank_no", "entity", "documents")


def frequent_names(spark: SparkSession, tables: Tables, one_in: int = 500) -> DataFrame:
    """Return the proper names that account for at least ``1 / one_in`` of all mentions.

    Counts are exact. Map-side aggregation limits the cost of the long tail to one shuffled row per name per task.
    """
    mention_counts = (
        read_articles(spark, tables)
        .select(F.explode("all_names.proper_name").alias("proper_name"))
        .filter(non_empty("proper_name"))
        .groupBy("proper_name")
        .agg(F.count("*").alias("mentions"))
    )
    total = mention_counts.agg(F.sum("mentions")).scalar()
    return mention_counts.withColumn("total_mentions", total).filter(
        F.col("mentions") * one_in >= F.col("total_mentions")
    )


def reported_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate reported counts by day, country and type, deduplicating figures repeated across articles."""
    group_cols = ["day_utc", "country_code", "count_type"]
    figure_cols = ["quantity", "object_type", "full_name"]
    # Grouping sets aggregate by figure and by outlet in a single pass. Quantity is null in the per-outlet rows.
    return (
        read_articles(spark, tables)
        .filter(has_publication_time())
        .select(
            utc_date("published_at").alias("day_utc"),
            empty_as_null("source_name").alias("outlet"),
            F.inline(
                F.arrays_zip(
                    *(f"counts_v2.{field}" for field in group_cols[1:] + figure_cols)
                )
            ),
        )
        .filter(
            non_empty("count_type")
            & non_empty("country_code")
            & (F.col("quantity") > 0)
        )
        .groupingSets(
            [group_cols + figure_cols, [*group_cols, "outlet"]],
            *group_cols,
            *figure_cols,
            "outlet",
        )
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum(F.when(F.col("quantity").isNotNull(), F.col("count"))).alias(
                "reports"
            ),
            F.count("quantity").alias("figures"),
            F.sum(F.col("quantity").cast("decimal(28, 0)")).alias("total_quantity"),
            F.max("quantity").alias("max_quantity"),
            F.count("outlet").alias("sources"),
        )
    )


def _parse_mention_date(mention: Column) -> Column:
    midnight = F.try_make_timestamp_ntz(
        mention["year_no"], mention["month_no"], mention["day_no"], *[F.lit(0)] * 3
    )
    is_complete = (
        mention["year_no"].between(1, 9999)
        & (mention["month_no"] > 0)
        & (mention["day_no"] > 0)
    )
    return F.when(is_complete, midnight.cast("date"))


def upcoming_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the future dates mentioned in articles, with the document count and top theme for each."""
    # Add a null theme as the total row for each date, so one aggregation yields both per-theme and total counts.
    themes = F.concat(
        F.array(F.lit(None)), F.coalesce(distinct_values("themes_v1"), F.array())
    )
    return (
        _read_documents_with_date(spark, tables)
        .withColumn(
            "mentioned_date",
            F.explode(
                F.array_distinct(F.transform("date_mentions", _parse_mention_date))
            ),
        )
        .filter(F.col("mentioned_date") > F.col("day_utc"))
        .withColumn("theme", F.explode(themes))
        .groupBy("mentioned_date", "theme")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("published_at").alias("first_announced"),
        )
        .groupBy("mentioned_date")
        .agg(
            F.max("documents").alias("documents"),
            F.min("first_announced").alias("first_announced"),
            top_value_by_weight("theme", "documents").alias("top_theme"),
        )
    )
