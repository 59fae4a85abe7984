"""Record store maintenance: compaction, upserts of reissued records and deduplication.

Jobs that take ``tables`` write a new store from exported records. Their counterparts that take a ``store`` work in
place and rewrite only the affected day partitions. In both cases, readers see the old version until the write commits.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.values import empty_as_null, sum_or_zero
from newsgraph.operators.materialise import (
    SizedDataFrame,
    materialise_as_table,
    materialise_with_stats,
)
from newsgraph.operators.ranks import top_per_group
from newsgraph.operators.skew import SALT, HotKeys, join_lookup
from newsgraph.parsing.fields import parse_field_sql
from newsgraph.parsing.records import has_all_fields, parse_lines
from newsgraph.schema import TEXT, struct
from newsgraph.settings import shuffle_partitions
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.store import (
    DAY_PARTITION_SCHEMA,
    RECORDS_PER_FILE,
    RecordStore,
    collect_day_partitions,
    file_day,
    with_partitions_from_record_id,
    repartition_by_row_count,
)
from newsgraph.sources.tables import Tables, read_articles, read_table
from newsgraph.sources.versioned import publish

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"


def repartition_into_full_files(df: DataFrame, records_per_file: int) -> DataFrame:
    """Repartition rows so that each day partition is written as full files plus at most one partial file.

    Each row is numbered within its day partition, using its position in its input partition and the row counts of
    preceding input partitions. A large day is therefore written by one task per output file.
    """
    partition_cols = DAY_PARTITION_SCHEMA.names
    offset_keys = ["partition_no", "folder_hash"]
    # Include the position in the sort so that row numbering is deterministic across task retries.
    numbered = (
        df.withColumns(
            {
                "folder_hash": F.xxhash64(*partition_cols),
                "position": F.monotonically_increasing_id(),
            }
        )
        .sortWithinPartitions("folder_hash", "position")
        .withColumns(
            {
                "partition_no": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        numbered.groupBy(offset_keys)
        .agg(F.count("*").alias("length"), F.min("position").alias("start"))
        .selectExpr(
            *offset_keys,
            "sum(length) OVER (PARTITION BY folder_hash ORDER BY partition_no) - length - start AS shift",
        )
    )
    file_index = F.expr(f"(position + shift) DIV {records_per_file}")
    return (
        join_lookup(numbered, offsets, offset_keys, "left")
        .repartition("folder_hash", file_index)
        .select(df.columns)
    )


def find_fragmented_days(store: RecordStore) -> list[str]:
    """Return the day partitions that have more data files than their row count requires."""
    files = store.read().select(
        *DAY_PARTITION_SCHEMA.names, F.input_file_name().alias("data_file")
    )
    excess_files = F.count_distinct("data_file") - F.ceil(
        F.count("*") / store.records_per_file
    )
    return collect_day_partitions(
        files.groupBy(DAY_PARTITION_SCHEMA.names)
        .agg(excess_files.alias("surplus"))
        .filter("surplus > 0")
    )


def compact_days(store: RecordStore, days: Collection[str]) -> None:
    """Compact the small files left by frequent loads in the given day partitions."""
    store.rewrite(
        days,
        lambda records: repartition_into_full_files(records, store.records_per_file),
    )


def compact_store(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write a compacted copy of all records, partitioned by family and day, and return per-partition statistics."""
    store = RecordStore(output_folder(spark, output))
    store.replace(
        repartition_into_full_files(
            with_partitions_from_record_id(read_articles(spark, tables)),
            store.records_per_file,
        )
    )
    return (
        store.read()
        .select("family", file_day(), "doc_id", "tone.word_count", "scores.score")
        .withColumn("data_file", F.xxhash64(F.input_file_name()))
        .groupBy("family", "file_day")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(empty_as_null("doc_id")).alias("documents"),
            sum_or_zero("word_count").alias("words"),
            sum_or_zero(F.array_size("score")).alias("score_entries"),
            F.count_distinct("data_file").alias("data_files"),
        )
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest (``record_id``, ``line``) per well-formed id, materialised as a table for column pruning."""
    is_well_formed = (
        F.col("raw_id").rlike(r"^[0-9]{14}-T?[0-9]{1,9}\z") & has_all_fields()
    )
    return materialise_as_table(
        lines.withColumn("raw_id", F.substring_index("line", "\t", 1))
        .filter(is_well_formed)
        .groupBy(F.expr(parse_field_sql("record_id", "raw_id")).alias("record_id"))
        .agg(F.max_by("line", "line_id").alias("line"))
    )


def _drop_outdated_records(
    existing: DataFrame, outdated_ids: SizedDataFrame
) -> DataFrame:
    """Drop records whose id is in ``outdated_ids`` and repartition by day partition, shuffling the records only once.

    If the ids are too large to broadcast, they are unioned in as tombstones, which that same shuffle co-locates with
    the matching records.
    """
    partition_cols = DAY_PARTITION_SCHEMA.names
    if outdated_ids.fits_broadcast:
        return join_lookup(
            existing, outdated_ids.named("record_id"), ["record_id"], "anti"
        ).hint("rebalance", *partition_cols)
    hot_keys = HotKeys(existing, ["record_id"])
    partition_hash = F.xxhash64(*partition_cols).alias("folder_hash")
    tombstones = hot_keys.replicate(outdated_ids.rows).withColumn("mark", F.lit(True))
    combined = (
        hot_keys.scatter(existing)
        .unionByName(tombstones, allowMissingColumns=True)
        .select("*", partition_hash)
    )
    # Safe to broadcast: there are at most three rows per calendar day.
    file_counts = existing.groupBy(partition_hash).agg(
        F.ceil(F.count("*") / RECORDS_PER_FILE).alias("files")
    )
    return (
        combined.join(F.broadcast(file_counts), "folder_hash")
        .withColumn(
            "share",
            F.xxhash64("folder_hash", F.pmod(F.xxhash64("record_id", SALT), "files")),
        )
        .repartition(
            max(
                existing.count() // RECORDS_PER_FILE,
                shuffle_partitions(existing.sparkSession),
            ),
            "share",
        )
        .withColumn(
            "marks",
            F.count("mark").over(Window.partitionBy("share", "record_id", SALT)),
        )
        .filter("marks = 0")
        .select(existing.columns)
    )


def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing records by ``record_id``, tagging each row with its ``outcome``."""
    existing_ids = existing.select("record_id", *DAY_PARTITION_SCHEMA.names).distinct()
    outdated_ids = materialise_with_stats(
        existing_ids.join(
            updates.select("record_id").hint("merge"), "record_id", "semi"
        )
    )
    replaced_ids = outdated_ids.rows.select(
        "record_id", F.lit(REPLACED).alias("outcome")
    ).distinct()
    incoming = join_lookup(updates, replaced_ids, ["record_id"], "left").fillna(
        {"outcome": INSERTED}
    )
    parsed = parse_lines(
        repartition_by_row_count(
            with_partitions_from_record_id(incoming).drop("record_id"), updates.count()
        )
    ).drop("line")
    unchanged = _drop_outdated_records(existing, outdated_ids).withColumn(
        "outcome", F.lit(KEPT)
    )
    return unchanged.unionByName(parsed, allowMissingColumns=True)


def upsert_lines(store: RecordStore, lines: DataFrame) -> None:
    """Upsert raw lines (``line_id``, ``line``) into a store, rewriting only the affected day partitions."""
    updates = get_latest_lines(lines)
    update_ids = updates.select("record_id")
    outdated_ids = join_lookup(
        store.read().select("record_id", *DAY_PARTITION_SCHEMA.names),
        update_ids,
        ["record_id"],
        "semi",
    )
    affected_days = collect_day_partitions(
        outdated_ids.unionByName(with_partitions_from_record_id(update_ids))
    )
    store.rewrite(
        affected_days, lambda records: merge_updates(records, updates).drop("outcome")
    )


def upsert_reissued_records(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert the latest raw line per id into the records, write the result and return each row's outcome."""
    updates = get_latest_lines(read_table(spark, tables, "feed_lines"))
    store = RecordStore(output_folder(spark, output), extra=struct(outcome=TEXT))
    store.replace(
        merge_updates(
            with_partitions_from_record_id(read_articles(spark, tables)), updates
        )
    )
    return store.read().select("record_id", "source_name", "doc_id", "outcome")


def has_valid_id() -> Column:
    """Check that a record's id is complete and not the empty-field placeholder. The result is never null."""
    return F.expr(
        "record_id.file_stamp IS NOT NULL AND record_id.file_stamp <> 0 "
        "AND record_id.translingual IS NOT NULL AND record_id.number_in_batch IS NOT NULL"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the latest published record per valid id, breaking ties by lowest ``doc_id``, then ``source_name``."""
    order_by = [
        F.desc_nulls_last("published_at"),
        F.asc_nulls_last("doc_id"),
        F.asc_nulls_last("source_name"),
    ]
    return top_per_group(
        records.filter(has_valid_id()), ["record_id"], order_by, 1
    ).drop("rank_no")


def remove_repeats(store: RecordStore) -> None:
    """Deduplicate a store by id, rewriting only day partitions with duplicates. Rows with invalid ids are kept."""
    ids = (
        store.read()
        .filter(has_valid_id())
        .select("record_id", *DAY_PARTITION_SCHEMA.names)
    )
    duplicate_ids = ids.groupBy("record_id").count().filter("count > 1")

    def deduplicate_partitions(records: DataFrame) -> DataFrame:
        deduplicated = deduplicate_records(records).unionByName(
            records.filter(~has_valid_id())
        )
        return deduplicated.hint("rebalance", *DAY_PARTITION_SCHEMA.names)

    store.rewrite(
        collect_day_partitions(join_lookup(ids, duplicate_ids, ["record_id"], "semi")),
        deduplicate_partitions,
    )


def dedupe_store(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write one record per id to ``output``/survivors and rows with invalid ids to ``output``/unidentified.

    Returns each retained record's header with the row count and distinct document count for its id. More than one
    document means that the id was used for conflicting content.
    """
    records = read_articles(spark, tables)
    output_dir = output_folder(spark, output)
    publish(
        records.filter(~has_valid_id()).hint("rebalance"),
        output_dir.child("unidentified").uri,
    )
    deduplicated = publish(
        deduplicate_records(records), output_dir.child("survivors").uri
    )
    counts_by_id = (
        records.filter(has_valid_id())
        .groupBy("record_id")
        .agg(
            F.count("*").alias("copies"), F.count_distinct("doc_id").alias("documents")
        )
    )
    return deduplicated.select(
        "record_id", "published_at", "doc_id", "source_name"
    ).join(counts_by_id, "record_id")
