"""Track changes to document headlines across crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.times import utc_day_number
from newsgraph.functions.values import has_publication_time, non_empty
from newsgraph.operators.skew import HotKeys
from newsgraph.sources.tables import Tables, read_articles


def _merge_title_versions(snapshots: DataFrame, *key_cols: str) -> DataFrame:
    """Merge each key's consecutive snapshots with the same title into one version."""
    window = Window.partitionBy(*key_cols).orderBy("published_at")
    return (
        snapshots.withColumn(
            "is_new", ~F.col("title").eqNullSafe(F.lag("title").over(window))
        )
        .withColumn("version_no", F.count_if("is_new").over(window))
        .groupBy(*key_cols, "version_no", "title")
        .agg(F.min("published_at").alias("valid_from"), F.count("*").alias("sightings"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(*key_cols).orderBy("version_no")
            ),
        )
    )


def _merge_title_versions_by_day(snapshots: DataFrame) -> DataFrame:
    """Build title versions for hot keys too large for one task: partition by day, then merge across days."""
    daily_versions = _merge_title_versions(
        snapshots.withColumn("day", utc_day_number("published_at")), "doc_id", "day"
    )
    window = Window.partitionBy("doc_id").orderBy("day")
    continues_previous_day = F.col("first_title").eqNullSafe(
        F.lag("last_title").over(window)
    )
    day_offsets = (
        daily_versions.groupBy("doc_id", "day")
        .agg(
            F.count("*").alias("versions"),
            F.min("valid_from").alias("start"),
            F.min_by("title", "version_no").alias("first_title"),
            F.max_by("title", "version_no").alias("last_title"),
        )
        .withColumn(
            "new_versions", F.col("versions") - continues_previous_day.cast("int")
        )
        .select(
            "doc_id",
            "day",
            (F.sum("new_versions").over(window) - F.col("versions")).alias("shift"),
            F.lead("start").over(window).alias("next_start"),
        )
    )
    return (
        daily_versions.join(day_offsets, ["doc_id", "day"])
        .groupBy(
            "doc_id",
            (F.col("version_no") + F.col("shift")).alias("version_no"),
            "title",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("sightings").alias("sightings"),
            F.max_by(F.coalesce("valid_to", "next_start"), "day").alias("valid_to"),
        )
    )


def document_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's headline history (SCD Type 2), with a validity period and crawl count per version."""
    crawls = (
        read_articles(spark, tables)
        .select("doc_id", "published_at", "extras.title")
        .filter(has_publication_time() & non_empty("doc_id"))
    )
    snapshots = (
        crawls.filter(non_empty("title"))
        .groupBy("doc_id", "published_at")
        .agg(F.min("title").alias("title"))
    )
    hot_keys = HotKeys(crawls, ["doc_id"])
    history = _merge_title_versions(snapshots.filter(~hot_keys.is_hot()), "doc_id")
    if hot_keys:
        history = history.unionByName(
            _merge_title_versions_by_day(snapshots.filter(hot_keys.is_hot()))
        )
    return history.selectExpr(
        "doc_id", "int(version_no)", "title", "valid_from", "valid_to", "sightings"
    )
