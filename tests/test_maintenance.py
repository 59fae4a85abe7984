import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsgraph import settings
from newsgraph.plans import maintenance, maintenance_sql
from newsgraph.plans.ingest import to_records
from newsgraph.schema import FEED_LINE_SCHEMA, RECORD_SCHEMA
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.store import RecordStore, with_partitions_from_record_id
from newsgraph.sources.tables import available_tables, read_articles
from newsgraph.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_feed_line,
    make_df,
    job_name,
    record_id,
    collect_dicts,
    spark_settings,
    collect_stage_metrics,
    make_input_tables,
    collect_sorted_tuples,
)

JOBS = [
    (maintenance.compact_store, maintenance_sql.COMPACT_STORE_SQL),
    (maintenance.upsert_reissued_records, maintenance_sql.UPSERT_REISSUED_RECORDS_SQL),
    (maintenance.dedupe_store, maintenance_sql.DEDUPE_STORE_SQL),
]


@pytest.fixture
def store(spark, tmp_path):
    return RecordStore(Folder(spark, tmp_path), records_per_file=7)


def make_raw_lines(spark, *line_specs):
    """Build a DataFrame of raw feed lines from (file day, record ID day, sequence number, doc ID) tuples."""
    rows = [
        {
            "line_id": line_id,
            "file_name": f"2024030{file_day}000000.kg.csv",
            "line": make_feed_line(
                record_id=f"2024030{id_day}000000-{sequence_no}", doc_id=doc_id
            ),
        }
        for line_id, (file_day, id_day, sequence_no, doc_id) in enumerate(line_specs)
    ]
    return make_df(spark, FEED_LINE_SCHEMA, rows)


def read_day_doc_pairs(store):
    return collect_sorted_tuples(store.read().select("day", "doc_id"))


def get_rewritten_days(store):
    """Return the days whose partitions no longer contain data from the first write."""
    partitions = store.log.snapshot().folders.items()
    return sorted(
        int(path.partition("day=")[2])
        for path, write_ids in partitions
        if "day=" in path and 0 not in write_ids
    )


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_plan_for_large_skewed_tables_matches_sql(
    spark, odd_dir, as_if_large, job, sql
):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_large_partition_is_written_in_parallel_with_at_most_one_partial_file(
    spark, odd_dir, store, tmp_path
):
    articles_df = read_articles(spark, odd_dir)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.replace(
            maintenance.repartition_into_full_files(
                with_partitions_from_record_id(articles_df).repartition(5, "doc_id"), 7
            )
        )

    file_row_counts = defaultdict(list)
    task_ids = defaultdict(set)
    for path in tmp_path.rglob("*.parquet"):
        file_row_counts[path.parent].append(pq.read_metadata(path).num_rows)
        task_ids[path.parent].add(path.name.split("-")[1])
    assert all(
        max(counts) <= 7 and sum(count < 7 for count in counts) <= 1
        for counts in file_row_counts.values()
    )
    assert max(map(len, task_ids.values())) > 3
    assert_same_rows(
        collect_dicts(store.read().select(RECORD_SCHEMA.names)),
        collect_dicts(articles_df),
    )


def test_only_fragmented_days_are_compacted(spark, store):
    store.append(
        to_records(make_raw_lines(spark, (1, 1, 0, "a"), (2, 2, 0, "b")), "15min")
    )
    store.append(to_records(make_raw_lines(spark, (2, 2, 1, "c")), "15min"))
    rows_before = collect_dicts(store.read())

    maintenance.compact_days(store, maintenance.find_fragmented_days(store))

    assert (
        get_rewritten_days(store) == [2]
        and maintenance.find_fragmented_days(store) == []
    )
    assert_same_rows(collect_dicts(store.read()), rows_before)


def test_upsert_rewrites_only_affected_days(spark, store):
    initial_df = make_raw_lines(
        spark,
        (1, 1, 0, "untouched"),
        (2, 2, 0, "kept"),
        (2, 3, 7, "misfiled"),
        (2, 3, 7, "misfiled"),
    )
    store.append(to_records(initial_df, "daily"))
    reissued_df = make_raw_lines(
        spark, (9, 3, 7, "superseded"), (9, 3, "007", "reissued"), (9, 4, 0, "new")
    )
    for _ in range(2):
        maintenance.upsert_lines(store, reissued_df)
        assert read_day_doc_pairs(store) == [
            (1, "untouched"),
            (2, "kept"),
            (3, "reissued"),
            (4, "new"),
        ]
    assert get_rewritten_days(store) == [2, 3, 4]


def test_upsert_is_idempotent(spark, odd_dir, store):
    tables = available_tables(spark, odd_dir)
    maintenance.upsert_reissued_records(spark, tables, store.root.uri)
    first_run_df = store.read()
    maintenance.upsert_reissued_records(
        spark, tables | {"articles": first_run_df}, store.root.uri
    )
    assert_same_rows(collect_dicts(store.read()), collect_dicts(first_run_df))


def test_duplicates_are_removed_across_days(spark, store):
    lines_df = make_raw_lines(
        spark,
        (1, 1, 0, "untouched"),
        (2, 2, 0, "b"),
        (3, 2, 0, "a"),
        *[(2, 2, "", "no id")] * 2,
    )
    store.append(to_records(lines_df, "daily"))
    maintenance.remove_repeats(store)
    assert read_day_doc_pairs(store) == [
        (1, "untouched"),
        (2, "no id"),
        (2, "no id"),
        (3, "a"),
    ]
    assert get_rewritten_days(store) == [2, 3]


def test_deduplication_accounts_for_every_row(spark, odd_dir, tmp_path):
    report_df = maintenance.dedupe_store(spark, odd_dir, str(tmp_path))
    deduped_df, missing_id_df = (
        read_published(spark, str(tmp_path / name))
        for name in ("survivors", "unidentified")
    )
    articles_df = read_articles(spark, odd_dir)
    assert (
        report_df.agg(F.sum("copies")).first()[0] + missing_id_df.count()
        == articles_df.count()
    )
    assert {repr(row) for row in collect_dicts(deduped_df.union(missing_id_df))} <= {
        repr(row) for row in collect_dicts(articles_df)
    }


@pytest.mark.parametrize("broadcast_bytes", ["0", "2000"])
def test_upsert_shuffles_stored_records_once_regardless_of_batch_size(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    articles = [
        {"record_id": record_id(20240301000000, i), "doc_id": rng.randbytes(5000).hex()}
        for i in range(200)
    ]
    lines_df = make_raw_lines(
        spark, *((1, 1, sequence_no, "reissued") for sequence_no in range(195, 400))
    )
    tables = make_input_tables(spark, articles=articles) | {"feed_lines": lines_df}

    def run_upsert():
        outcome_counts_df = (
            maintenance.upsert_reissued_records(spark, tables)
            .groupBy("outcome")
            .count()
        )
        assert collect_sorted_tuples(outcome_counts_df) == [
            ("inserted", 200),
            ("kept", 195),
            ("replaced", 5),
        ]

    with spark_settings(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        shuffle_bytes = sum(
            stage.shuffleWriteBytes()
            for stage in collect_stage_metrics(spark, run_upsert)
        )
    assert shuffle_bytes < 1.5 * sum(len(article["doc_id"]) for article in articles)
