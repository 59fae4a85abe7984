"""The malformed lines in this module are synthetic test data."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsgraph.plans.ingest import summarise_store
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.store import RecordStore
from newsgraph.sources.tables import TABLE_SCHEMAS
from newsgraph.streaming import (
    aggregates,
    aggregates_sql,
    alerts,
    alerts_sql,
    ledger,
    ledger_sql,
    runner,
)
from newsgraph.streaming.ingest import ingest_landing_folder
from newsgraph.streaming.runner import Pace
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    files_under,
    job_name,
    make_lines_for_file,
    spark_settings,
    collect_sorted_tuples,
    utc,
    write_lines,
)

STREAMS = [
    (
        aggregates.stream_period_counts,
        aggregates_sql.STREAM_PERIOD_COUNTS_SQL,
        "feed_lines",
    ),
    (aggregates.stream_theme_tone, aggregates_sql.STREAM_THEME_TONE_SQL, "articles"),
    (
        aggregates.stream_document_register,
        aggregates_sql.STREAM_DOCUMENT_REGISTER_SQL,
        "articles",
    ),
    (alerts.stream_search_alerts, alerts_sql.STREAM_SEARCH_ALERTS_SQL, "articles"),
    (
        ledger.stream_ledger_upsert,
        ledger_sql.STREAM_LEDGER_UPSERT_SQL,
        "ledger_staging",
    ),
]


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""
    commits_dir = output_dir / "_progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("job", "sql"), [stream[:2] for stream in STREAMS], ids=job_name
)
def test_stream_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("job", "sql", "source"), STREAMS, ids=job_name)
def test_stream_matches_sql_after_late_rows_restarts_and_replays(
    spark, odd_dir, tmp_path, monkeypatch, job, sql, source
):
    monkeypatch.setattr(runner, "UPDATES_PER_REWRITE", 2)
    input_dir = tmp_path / "arriving"
    output_dir = tmp_path / "output"
    shutil.copytree(
        odd_dir, input_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    (input_dir / f"{source}.parquet").mkdir()
    rows = pq.read_table(Path(odd_dir, f"{source}.parquet"))

    def write_parts_and_run(*parts):
        for part in parts:
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                input_dir / f"{source}.parquet/{part}.parquet",
            )
        return job(spark, str(input_dir), str(output_dir), Pace(files_per_batch=1))

    write_parts_and_run(2, 0)
    delete_last_checkpoint_commit(output_dir)
    assert_matches_sql(write_parts_and_run(1), sql, odd_dir)


@pytest.mark.parametrize(
    ("job", "source", "counted", "windows"),
    [
        (aggregates.stream_period_counts, "feed_lines", "line_count", 3),
        (aggregates.stream_theme_tone, "articles", "records", 4),
    ],
)
def test_windows_older_than_watermark_are_final(
    spark, tmp_path, job, source, counted, windows
):
    (tmp_path / f"{source}.parquet").mkdir()
    for batch_index, days in enumerate([(1, 20), (1, 19)]):
        rows = [
            {
                "file_name": f"202403{day:02}000000.kg.csv",
                "published_at": utc(2024, 3, day),
                "themes_v1": ["TRADE"],
            }
            for day in days
        ]
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[source], rows),
            tmp_path / f"{source}.parquet/{batch_index}.parquet",
        )
        result_df = job(
            spark, str(tmp_path), str(tmp_path / "output"), max_lateness="7 days"
        )
    assert collect_sorted_tuples(result_df.groupBy().sum(counted)) == [(3 * windows,)]
    key_columns = result_df.columns[: result_df.columns.index(counted)]
    assert collect_sorted_tuples(
        runner.read_upsert_table(spark, str(tmp_path / "output"), key_columns)
    ) == collect_sorted_tuples(result_df)


def test_alerts_are_deduplicated_for_repeated_documents(spark, tmp_path):
    search = {"search_id": 1, "kind": "theme", "term": "TRADE"}
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["saved_searches"], [search]),
        tmp_path / "saved_searches.parquet",
    )
    (tmp_path / "articles.parquet").mkdir()
    for batch_index, doc_ids in enumerate(["aab", "bc"]):
        rows = [
            {"doc_id": doc_id, "themes_v2": [{"theme": "TRADE"}]} for doc_id in doc_ids
        ]
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS["articles"], rows),
            tmp_path / f"articles.parquet/{batch_index}.parquet",
        )
        alerts.stream_search_alerts(spark, str(tmp_path), str(tmp_path / "output"))
    written_df = spark.read.parquet(str(tmp_path / "output")).select(
        "doc_id", "write_no"
    )
    assert collect_sorted_tuples(written_df) == [("a", 0), ("b", 0), ("c", 1)]


def test_alerts_are_deduplicated_across_many_micro_batches(spark, tmp_path):
    search = {"search_id": 1, "kind": "theme", "term": "TRADE"}
    batch_count = runner.UPDATES_PER_REWRITE + 8
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["saved_searches"], [search]),
        tmp_path / "saved_searches.parquet",
    )
    (tmp_path / "articles.parquet").mkdir()
    for batch_index in range(batch_count):
        rows = [
            {"doc_id": str(doc_id), "themes_v2": [{"theme": "TRADE"}]}
            for doc_id in (0, batch_index)
        ]
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS["articles"], rows),
            tmp_path / f"articles.parquet/{batch_index}.parquet",
        )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        alerts.stream_search_alerts(
            spark, str(tmp_path), str(tmp_path / "output"), Pace(files_per_batch=1)
        )
    assert spark.read.parquet(str(tmp_path / "output")).count() == batch_count


def test_alerts_match_sql_when_searches_are_too_large_to_broadcast(
    spark, odd_dir, as_if_large
):
    assert_matches_sql(
        alerts.stream_search_alerts(spark, odd_dir),
        alerts_sql.STREAM_SEARCH_ALERTS_SQL,
        odd_dir,
    )


def test_stream_preserves_session_config(spark, odd_dir):
    conf_before = spark.conf.getAll
    aggregates.stream_period_counts(spark, odd_dir)
    assert spark.conf.getAll == conf_before


class CrashAfterAppendStore(RecordStore):
    def append(self, df, batch_id=None):
        super().append(df, batch_id)
        raise SimulatedCrash


def test_landed_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_root = Folder(spark, tmp_path / "store")
    first_file = "20240302000000.kg.csv"
    second_file = "20240302001500.translation.kg.csv"
    late_file = "20240101000000.kg.csv"
    write_lines(landing_dir / first_file, make_lines_for_file(first_file, 2) * 2)
    write_lines(
        landing_dir / second_file, [*make_lines_for_file(second_file, 1), "cut"]
    )
    write_lines(
        landing_dir / "20240230000000.kg.csv", make_lines_for_file(first_file, 1)
    )
    with pytest.raises(StreamingQueryException):
        ingest_landing_folder(
            CrashAfterAppendStore(store_root),
            str(landing_dir),
            pace=Pace(files_per_batch=1),
        )
    write_lines(landing_dir / late_file, make_lines_for_file(late_file, 1))
    os.utime(landing_dir / late_file, (1e9, 1e9))

    store = RecordStore(store_root)
    ingest_landing_folder(store, str(landing_dir))

    summary_df = summarise_store(store, "file_name").selectExpr(
        "* EXCEPT (file_day)", "string(file_day)"
    )
    assert collect_sorted_tuples(summary_df) == [
        (late_file, "eng", 1, 0, 1, "2024-01-01"),
        (first_file, "eng", 4, 0, 2, "2024-03-02"),
        (second_file, "translingual", 2, 1, 1, "2024-03-02"),
    ]
    assert collect_sorted_tuples(store.quarantine()) == [
        (second_file, 0, "field_count", "cut")
    ]
    files_before = files_under(tmp_path)
    ingest_landing_folder(store, str(landing_dir))
    assert files_under(tmp_path) == files_before

    shutil.copytree(
        tmp_path / "store",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(FileNotFoundError, match="_progress"):
        ingest_landing_folder(
            RecordStore(Folder(spark, tmp_path / "restored")), str(landing_dir)
        )
