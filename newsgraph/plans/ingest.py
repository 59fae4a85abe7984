"""Ingest landed text files into the record store and publish the ledger.

Each write to the store is atomic and includes a receipt per file. A run can therefore determine from the store alone
which pending files an interrupted run already committed, so the load is idempotent and safe to rerun at any point.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import (
    TIMESTAMP_DIGITS,
    batch_key,
    validate_period,
    is_in_files,
    is_record_file,
)
from newsgraph.functions.values import empty_as_null, sum_or_zero
from newsgraph.operators.materialise import materialise
from newsgraph.operators.skew import join_lookup
from newsgraph.parsing.records import has_bad_value, parse_and_validate_lines
from newsgraph.plans.batches import pending_files, plan_batches
from newsgraph.plans.metrics import build_ledger_entries
from newsgraph.reporting import log, report_each
from newsgraph.settings import record_suffixes
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.landing import read_landed_lines
from newsgraph.sources.ledger import report_ledger
from newsgraph.sources.store import (
    RecordStore,
    day_partition_path,
    file_day,
    with_partitions_from_file_name,
    repartition_by_file_size,
)
from newsgraph.sources.tables import Tables, read_table
from newsgraph.sources.warehouse import Warehouse

# Each job loads many batches at once to fully utilise the cluster; a long backfill commits after this many files.
FILES_PER_WRITE = 20_000

_TYPICAL_LINE_BYTES = 1500


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: the pending file count, the number of lines stored from those files, and the updated ledger.

    ``refused`` lists the family and key of each batch rejected in strict mode.
    """

    files_pending: int
    lines_stored: int
    ledger: DataFrame
    refused: list[tuple[str, str]]


def to_records(lines: DataFrame, period: str) -> DataFrame:
    """Parse (``file_name``, ``line``) rows into store records, shuffling first because raw lines are more compact.

    Lines read from files include ``file_size``. For lines from a table, it is estimated from each file's row count.
    """
    if "file_size" not in lines.columns:
        sizes = lines.groupBy("file_name").agg(
            (F.count("*") * _TYPICAL_LINE_BYTES).alias("file_size")
        )
        lines = join_lookup(lines, sizes, ["file_name"])
    with_partitions = with_partitions_from_file_name(
        lines.select("file_name", "file_size", "line")
    )
    parsed = parse_and_validate_lines(repartition_by_file_size(with_partitions, period))
    english, translingual = record_suffixes()
    suffix = F.when(F.col("record_id.translingual"), translingual).otherwise(english)
    has_file_stamp = F.col("record_id").isNotNull() & F.left(
        "line", F.lit(TIMESTAMP_DIGITS + 1)
    ).rlike("^[0-9]{14}-")
    lineage_cols = {
        "claimed_file": F.when(
            has_file_stamp, F.concat(F.left("line", F.lit(TIMESTAMP_DIGITS)), suffix)
        ),
        "faulty_line": F.when(F.size("faulty_fields") > 0, F.col("line")),
    }
    return parsed.withColumns(lineage_cols).drop("line")


def validate_batches(records: DataFrame, period: str) -> DataFrame:
    """Count the total and invalid lines per batch. A batch is rejected if any line has an unparseable value."""
    validation_results = materialise(
        records.groupBy("family", batch_key(period).alias("batch_key"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(has_bad_value()).alias("bad_lines"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )
    rejected = validation_results.filter("NOT accepted").select(
        "family", "batch_key", "bad_lines"
    )
    report_each("Refused batch", rejected, logging.WARNING)
    return validation_results


def _filter_accepted_records(
    records: DataFrame, validation_results: DataFrame, period: str
) -> DataFrame:
    join_keys = ["family", "batch_key"]
    keyed = records.withColumn("batch_key", batch_key(period))
    return join_lookup(
        keyed,
        validation_results.filter("accepted").select(join_keys),
        join_keys,
        "semi",
    ).select(records.columns)


def _plan_writes(pending: DataFrame, period: str) -> Iterator[dict[str, str]]:
    """Yield a mapping of file name to day partition path for each write, oldest first, without splitting batches."""
    batches = plan_batches(
        pending.selectExpr("file_name", "bigint(size_mb * 1000000) AS size_bytes"),
        [period],
    )
    with_partitions = with_partitions_from_file_name(
        batches.withColumn("file_name", F.col("file_names")[0])
    )
    files = {}
    for file_names, partition_path in (
        with_partitions.orderBy("batch_key")
        .select("file_names", day_partition_path())
        .toLocalIterator()
    ):
        files |= dict.fromkeys(file_names, partition_path)
        if len(files) >= FILES_PER_WRITE:
            yield files
            files = {}
    if files:
        yield files


def _store_files(
    store: RecordStore,
    landing_dir: str,
    files: Mapping[str, str],
    period: str,
    strict: bool,
) -> list[tuple[str, str]]:
    """Append the files that have no receipt yet to the store, and return the rejected batches."""
    stored_files = {
        row.file_name
        for row in store.receipts()
        .filter(is_in_files(files))
        .select("file_name")
        .distinct()
        .collect()
    }
    log.info(
        "Loading %d files, of which an earlier run stored %d",
        len(files),
        len(stored_files),
    )
    lines = read_landed_lines(
        store.root.spark, landing_dir, files.keys() - stored_files
    )
    if lines.isEmpty():
        return []
    records, rejected = to_records(lines, period), []
    if strict:
        records = materialise(records)
        validation_results = validate_batches(records, period)
        records = _filter_accepted_records(records, validation_results, period)
        rejected = sorted(
            (row.family, row.batch_key)
            for row in validation_results.filter("NOT accepted").collect()
        )
    store.append(records, days=set(files.values()))
    return rejected


def load_pending_files(
    warehouse: Warehouse,
    landing_dir: str,
    run_at: datetime,
    period: str = "daily",
    strict: bool = False,
) -> LoadReport:
    """Load the files that are in the download metrics but not in the ledger, then publish the ledger.

    A file's ledger entry counts the stored lines whose record ID references it, even if they arrived in another pending
    file. A file that no line references, such as an empty one, gets no entry and stays pending, but is never stored
    twice.
    """
    validate_period(period)
    store, ledger = warehouse.store, warehouse.ledger
    ledger_tables = ledger.published.read(), ledger.staging.read()
    pending = materialise(
        pending_files(warehouse.download_metrics.read(), *ledger_tables)
    )

    files_pending, rejected = 0, []
    for files in _plan_writes(pending, period):
        rejected += _store_files(store, landing_dir, files, period, strict)
        files_pending += len(files)

    receipts = store.receipts().join(pending, "file_name", "semi")
    row_counts = receipts.groupBy(F.col("claimed_file").alias("file_name")).agg(
        F.sum("lines").alias("total_rows")
    )
    file_stats = materialise(row_counts.join(pending, "file_name", "left"))
    lines_stored, new_entry_count = file_stats.agg(
        sum_or_zero("total_rows"), F.count("file_ts")
    ).first()
    if new_entry_count:
        ledger.stage(build_ledger_entries(file_stats.dropna(subset="file_ts"), run_at))
    ledger.publish()
    return LoadReport(
        files_pending, lines_stored, report_ledger(ledger.published.read()), rejected
    )


def summarise_store(store: RecordStore, *by: str) -> DataFrame:
    """Count records, corrupt records and distinct documents, grouped by family, day and any ``by`` columns."""
    return (
        store.read()
        .groupBy(*by, "family", file_day())
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("record_id").isNull()).alias("corrupt_records"),
            F.count_distinct(empty_as_null("doc_id")).alias("documents"),
        )
    )


def strict_batch_load(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    period: str = "15min",
) -> DataFrame:
    """Append raw lines to a store in strict mode; return each batch's validation result and stored row count.

    Previously loaded files are revalidated but not written again.
    """
    store = RecordStore(output_folder(spark, output))
    lines = read_table(spark, tables, "feed_lines", spread=True).filter(
        is_record_file()
    )
    records = materialise(to_records(lines, period))
    validation_results = validate_batches(records, period)
    stored_files = store.receipts().select("file_name").distinct()
    store.append(
        join_lookup(
            _filter_accepted_records(records, validation_results, period),
            stored_files,
            ["file_name"],
            "anti",
        )
    )
    stored_counts = (
        store.read().groupBy("family", batch_key(period).alias("batch_key")).count()
    )
    return validation_results.join(
        stored_counts, ["family", "batch_key"], "left"
    ).selectExpr(
        "family",
        "batch_key",
        "line_count",
        "bad_lines",
        "accepted",
        "coalesce(count, 0) AS stored_rows",
    )
