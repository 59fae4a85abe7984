"""An inverted index from people, organisations, themes, places and names to the records that mention them.

Parquet cannot push down predicates on array columns. The index is partitioned by kind and each file is sorted by
term, so a lookup reads only the pages that may contain the term instead of scanning the whole store.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.mentions import MENTION_LISTS, extract_mentions
from newsgraph.functions.values import non_empty
from newsgraph.operators.lists import explode_by_kind
from newsgraph.operators.materialise import materialise, materialise_with_stats
from newsgraph.operators.ranks import top_per_group
from newsgraph.operators.skew import join_lookup
from newsgraph.schema import INT, RECORD_ID_SCHEMA, TEXT, concat_schemas, struct
from newsgraph.settings import rows_per_key, rows_per_task, with_defaults
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.tables import Tables, read_articles, read_table
from newsgraph.sources.versioned import VersionedTable

INDEX_ENTRY_SCHEMA = concat_schemas(
    struct(kind=TEXT, term=TEXT), RECORD_ID_SCHEMA, struct(first_offset=INT)
)

# Mentions are about 20 times larger in memory than in Parquet, so use smaller input partitions than usual.
_SMALL_SCAN_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def _repartition_and_group(
    df: DataFrame, row_count: int, group_keys: list[str]
) -> GroupedData:
    """Repartition and group by high-cardinality keys, scaling the number of partitions with ``row_count``."""
    spark = df.sparkSession
    min_partitions = min(
        row_count // rows_per_key(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        max(row_count // rows_per_task(spark) + 1, min_partitions), *group_keys
    ).groupBy(group_keys)


def _index_table(spark: SparkSession, uri: str | None) -> VersionedTable:
    return VersionedTable(
        output_folder(spark, uri), INDEX_ENTRY_SCHEMA, partition_by=["kind"]
    )


def build_entity_index(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Overwrite the index at ``output`` and return it: one row per kind, term and record, with the first offset."""
    group_keys = ["kind", "term", *RECORD_ID_SCHEMA.names]
    mentions_by_kind = {kind: extract_mentions(kind) for kind in MENTION_LISTS}
    array_sizes = (
        F.coalesce(F.array_size(".".join(path)), F.lit(0))
        for path in MENTION_LISTS.values()
    )
    mention_count = (
        read_articles(spark, tables).select(F.sum(sum(array_sizes))).first()[0] or 0
    )
    mentions = (
        explode_by_kind(
            read_articles(spark, tables, spread=True), mentions_by_kind, "mention"
        )
        .select("record_id.*", "kind", "mention.*")
        .dropna(subset=RECORD_ID_SCHEMA.names)
        .filter(non_empty("term"))
    )
    entries = _repartition_and_group(mentions, mention_count, group_keys).agg(
        F.min("char_offset").alias("first_offset")
    )
    index = _index_table(spark, output)
    # Write without another shuffle. The grouping keys include the record id, which prevents skew from common terms.
    with with_defaults(spark, _SMALL_SCAN_PARTITION_CONF):
        index.replace(entries.sortWithinPartitions(group_keys))
    return index.read()


def lookup_term(spark: SparkSession, index_dir: str, kind: str, term: str) -> DataFrame:
    """Return the index entries for a term."""
    return (
        _index_table(spark, index_dir)
        .read()
        .filter((F.col("kind") == kind) & (F.col("term") == term))
    )


def _get_or_build_index(
    spark: SparkSession, tables: Tables, index_dir: str | None
) -> VersionedTable:
    """Return the index at ``index_dir``, building it first if it does not exist."""
    index = _index_table(spark, index_dir)
    if not index.folders():
        build_entity_index(spark, tables, index.root.uri)
    return index


def records_by_index(
    spark: SparkSession,
    tables: Tables,
    index_dir: str | None = None,
    kind: str = "place",
    term: str = "Kirrowen",
) -> DataFrame:
    """Look up a term in the stored index and return each matching record's id and first mention offset."""
    return lookup_term(
        spark, _get_or_build_index(spark, tables, index_dir).root.uri, kind, term
    ).drop("kind", "term")


def rank_search_hits(
    spark: SparkSession, tables: Tables, index_dir: str | None = None, hits: int = 20
) -> DataFrame:
    """Return the most relevant records for each saved search from the stored index, including partial matches.

    A condition matched by n of the N indexed records has the IDF weight ln(1 + N / n). A record's score is the sum
    of the weights of the conditions it matches. Ties are broken by newest file first.
    """
    index = _get_or_build_index(spark, tables, index_dir).read()
    join_keys = ["kind", "term"]
    conditions = read_table(spark, tables, "saved_searches").distinct()
    with with_defaults(spark, _SMALL_SCAN_PARTITION_CONF):
        record_count = index.select(RECORD_ID_SCHEMA.names).distinct().count()
        entries = materialise(
            join_lookup(
                index.drop("first_offset"),
                conditions.select(join_keys).distinct(),
                join_keys,
                "semi",
            )
        )
    condition_counts = materialise_with_stats(
        conditions.join(entries.groupBy(join_keys).count(), join_keys)
    )
    match_count = condition_counts.rows.select(F.sum("count")).first()[0] or 0
    group_keys = ["search_id", *RECORD_ID_SCHEMA.names]
    matches = join_lookup(entries, condition_counts, join_keys).select(
        *group_keys, F.log(1 + record_count / F.col("count")).alias("weight")
    )
    scored = _repartition_and_group(matches, match_count, group_keys).agg(
        F.count("*").cast("int").alias("conditions_met"),
        F.round(F.sum("weight"), 6).alias("score"),
    )
    order_by = [
        F.desc("score"),
        F.desc("file_stamp"),
        "translingual",
        "number_in_batch",
    ]
    return top_per_group(scored, ["search_id"], order_by, hits).select(
        "search_id", "rank_no", *scored.columns[1:]
    )
