"""The malformed lines in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from newsgraph import settings
from newsgraph.parsing.records_sql import PARSE_RECORDS_SQL
from newsgraph.plans import (
    audit,
    audit_sql,
    batches,
    batches_sql,
    cycle,
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
)
from newsgraph.plans.maintenance import remove_repeats
from newsgraph.plans.selection import DownloadRange
from newsgraph.schema import RECORD_SCHEMA
from newsgraph.sources import store
from newsgraph.sources.landing import list_files, read_landed_lines
from newsgraph.sources.ledger import Ledger
from newsgraph.sources.store import RecordStore
from newsgraph.sources.tables import available_tables
from newsgraph.sources.versioned import VersionedTable
from newsgraph.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    make_feed_line,
    files_under,
    count_full_scans,
    job_name,
    make_lines_for_file,
    run_sql,
    spark_settings,
    stop,
    make_input_tables,
    collect_sorted_tuples,
    utc,
    write_archive,
    write_lines,
)

JOBS = [
    (batches.plan_ingest_batches, batches_sql.PLAN_INGEST_BATCHES_SQL),
    (metrics.snapshot_download_metrics, metrics_sql.SNAPSHOT_DOWNLOAD_METRICS_SQL),
    (metrics.record_file_metrics, metrics_sql.RECORD_FILE_METRICS_SQL),
    (metrics.publish_ledger, metrics_sql.PUBLISH_LEDGER_SQL),
    (ingest.strict_batch_load, ingest_sql.STRICT_BATCH_LOAD_SQL),
    (audit.reconcile_files, audit_sql.RECONCILE_FILES_SQL),
    (audit.feed_gaps, audit_sql.FEED_GAPS_SQL),
    (audit.ledger_daily_report, audit_sql.LEDGER_DAILY_REPORT_SQL),
]

FIRST = "20240301000000.kg.csv"
SECOND = "20240301001500.kg.csv"
THIRD = "20240301010000.kg.csv"
TRANSLATED = "20240301000000.translation.kg.csv"
LATE = "20231231234500.kg.csv"
RUN_AT = utc(2024, 3, 2)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def load(spark, landing, warehouse):
    """Run a load from the landing and warehouse directories, sharing no in-memory state between runs."""

    def run_load(**options):
        fresh_warehouse = Warehouse(spark, warehouse.root.uri)
        metrics.refresh_download_metrics(
            fresh_warehouse, list_files(spark, str(landing))
        )
        return ingest.load_pending_files(
            fresh_warehouse, str(landing), RUN_AT, **options
        )

    return run_load


def read_ledger_row_counts(warehouse):
    return dict(
        collect_sorted_tuples(
            warehouse.ledger.published.read().select("file_name", "total_rows")
        )
    )


def stored(warehouse):
    return dict(
        collect_sorted_tuples(warehouse.store.read().groupBy("file_name").count())
    )


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_load_writes_records_quarantine_and_ledger_once(
    landing, warehouse, load, tmp_path, caplog
):
    bad_value_line = make_feed_line(
        record_id="20240301000000-9", tone="loud", doc_id="carriage\rreturn"
    )
    write_lines(
        landing / FIRST,
        [
            *make_lines_for_file(FIRST, 2) * 2,
            bad_value_line,
            *make_lines_for_file(TRANSLATED, 1),
        ],
    )
    write_lines(landing / TRANSLATED, make_lines_for_file(TRANSLATED, 2))
    write_lines(landing / LATE, make_lines_for_file(LATE, 1))
    write_lines(landing / SECOND, ["cut\tshort", ""])
    write_lines(landing / THIRD, [])
    write_lines(landing / f"copy of {FIRST}", make_lines_for_file(FIRST, 5))

    report = load()

    assert (report.files_pending, report.lines_stored) == (5, 11)
    assert stored(warehouse) == {FIRST: 6, TRANSLATED: 2, LATE: 1, SECOND: 2}
    assert read_ledger_row_counts(warehouse) == {FIRST: 5, TRANSLATED: 3, LATE: 1}
    assert collect_sorted_tuples(warehouse.store.quarantine()) == [
        (FIRST, 16, "bad_value", bad_value_line),
        (SECOND, 0, "field_count", ""),
        (SECOND, 0, "field_count", "cut\tshort"),
    ]
    assert (
        warehouse.ledger.staging.read().isEmpty()
        and "Ledger: 3 files, 9 records" in caplog.text
    )
    assert (
        tmp_path / "warehouse/records/family=eng/year=2023/month=12/day=31"
    ).is_dir()
    assert not list((tmp_path / "warehouse/ledger_staging").rglob("*.parquet"))

    def list_written_files():
        return [
            name for name in files_under(tmp_path) if "download_metrics" not in name
        ]

    files_before = list_written_files()
    assert load().files_pending == 2
    assert list_written_files() == files_before


def test_stored_records_match_parsed_lines(landing, warehouse, load, odd_dir):
    write_lines(
        landing / FIRST, run_sql("SELECT line FROM feed_lines", odd_dir)[0].to_pylist()
    )
    load(period="15min")
    expected_sql = f"SELECT * EXCLUDE (line_id) FROM ({PARSE_RECORDS_SQL})"
    assert_matches_sql(
        warehouse.store.read().select(RECORD_SCHEMA.names), expected_sql, odd_dir
    )


@pytest.mark.parametrize(
    ("owner", "step", "has_ledger"),
    [
        (RecordStore, "_set_faults_aside", True),
        (Ledger, "stage", True),
        (Ledger, "publish", True),
        (Ledger, "publish", False),
        (VersionedTable, "clear", True),
    ],
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    landing, warehouse, load, monkeypatch, owner, step, has_ledger
):
    write_lines(landing / FIRST, make_lines_for_file(FIRST, 1))
    if has_ledger:
        load()
    counts_before = read_ledger_row_counts(warehouse)
    write_lines(landing / SECOND, [*make_lines_for_file(SECOND, 1) * 2, "cut"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, stop)
        load()
    assert read_ledger_row_counts(warehouse) in (counts_before, {FIRST: 1, SECOND: 2})

    write_lines(landing / THIRD, make_lines_for_file(THIRD, 4))
    load()

    assert stored(warehouse) == {FIRST: 1, SECOND: 3, THIRD: 4}
    assert read_ledger_row_counts(warehouse) == {FIRST: 1, SECOND: 2, THIRD: 4}
    assert (
        warehouse.store.quarantine().count() == 1
        and warehouse.ledger.staging.read().isEmpty()
    )


def test_large_backfill_commits_in_multiple_writes(
    landing, warehouse, load, monkeypatch
):
    monkeypatch.setattr(ingest, "FILES_PER_WRITE", 2)
    for name in (LATE, FIRST, SECOND, THIRD):
        write_lines(
            landing / name, make_lines_for_file(name, 1) + make_lines_for_file(THIRD, 1)
        )
    load(period="hourly")
    assert warehouse.store.log.snapshot().writes() == [0, 1]
    assert read_ledger_row_counts(warehouse) == {LATE: 1, FIRST: 1, SECOND: 1, THIRD: 5}


def test_rejected_batch_is_loaded_after_repair(
    landing, warehouse, load, caplog, any_size
):
    write_lines(landing / FIRST, make_lines_for_file(FIRST, 2))
    write_lines(landing / SECOND, [make_feed_line(published_at="yesterday")])
    write_lines(landing / THIRD, [*make_lines_for_file(THIRD, 1), "cut"])
    assert load(period="hourly", strict=True).refused == [("eng", "2024030100")]
    assert stored(warehouse) == {THIRD: 2} and read_ledger_row_counts(warehouse) == {
        THIRD: 1
    }
    assert "Refused batch: family eng, batch_key 2024030100, bad_lines 1" in caplog.text

    write_lines(landing / SECOND, make_lines_for_file(SECOND, 1))
    load(period="hourly", strict=True)
    assert stored(warehouse) == {FIRST: 2, SECOND: 1, THIRD: 2}


def test_load_scans_input_once(spark, landing, warehouse):
    write_lines(landing / FIRST, make_lines_for_file(FIRST, 500))

    def parse():
        records_df = ingest.to_records(
            read_landed_lines(spark, str(landing), [FIRST]), "daily"
        )
        records_df.write.format("noop").mode("append").save()

    assert count_full_scans(spark, parse, 500) == 1


def test_large_file_is_split_into_tasks_by_size(spark, landing, monkeypatch):
    monkeypatch.setattr(store, "BYTES_PER_SHARE", 5000)
    write_lines(landing / FIRST, make_lines_for_file(FIRST, 1000))
    write_lines(landing / SECOND, make_lines_for_file(SECOND, 4000))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        for name, max_tasks in ((FIRST, 4), (SECOND, 16)):
            records_df = ingest.to_records(
                read_landed_lines(spark, str(landing), [name]), "daily"
            )
            rows_per_task = dict(
                collect_sorted_tuples(
                    records_df.select(F.spark_partition_id().alias("task"))
                    .groupBy("task")
                    .count()
                )
            )
            assert (
                0.7 * max_tasks <= len(rows_per_task) <= max_tasks
                and max(rows_per_task.values()) < 700
            )


def test_file_is_not_reloaded_after_deduplication_removes_its_records(
    landing, warehouse, load
):
    write_lines(landing / FIRST, make_lines_for_file(FIRST, 2))
    write_lines(
        landing / SECOND,
        [make_feed_line(record_id="20240301000000-0", doc_id="later copy")],
    )
    load()
    remove_repeats(warehouse.store)
    assert load().files_pending == 1 and stored(warehouse) == {FIRST: 2}


def test_integer_with_control_character_is_null_and_quarantined(
    landing, warehouse, load
):
    write_lines(landing / FIRST, [make_feed_line(themes_v2="A,12\r;B,\x017;C, +3 ;")])
    load()
    assert collect_sorted_tuples(
        warehouse.store.read().select("themes_v2.char_offset")
    ) == [([None, None, 3],)]
    assert collect_sorted_tuples(
        warehouse.store.quarantine().select("field_no", "reason")
    ) == [(9, "bad_value")]


def test_unsupported_period_is_rejected(spark, odd_dir, load):
    for invalid_call in (
        lambda: load(period="weekly"),
        lambda: batches.plan_ingest_batches(spark, odd_dir, ["weekly"]),
        lambda: cycle.CycleOptions("lists", "landing", "warehouse", period="weekly"),
    ):
        with pytest.raises(ValueError, match="weekly"):
            invalid_call()


def test_batch_plan_falls_back_to_staging_when_ledger_is_missing(spark):
    landed_files = [{"file_name": name, "size_bytes": 1} for name in (FIRST, SECOND)]

    def get_planned_files(**ledger_tables):
        plan_df = batches.plan_ingest_batches(
            spark,
            make_input_tables(spark, landed_files=landed_files, **ledger_tables),
            ["daily"],
        )
        return plan_df.first().file_names

    assert get_planned_files() == [FIRST, SECOND]
    assert get_planned_files(load_ledger=[], ledger_staging=landed_files[:1]) == [
        SECOND
    ]
    assert get_planned_files(
        load_ledger=landed_files[1:], ledger_staging=landed_files[:1]
    ) == [FIRST]


def test_no_metrics_are_written_without_record_files(spark, tmp_path):
    tables = make_input_tables(
        spark, landed_files=[{"file_name": ".folder_state", "size_bytes": 1}]
    )
    assert metrics.snapshot_download_metrics(spark, tables, str(tmp_path)).isEmpty()
    assert files_under(tmp_path) == []


@pytest.mark.parametrize(
    "job",
    [
        metrics.snapshot_download_metrics,
        metrics.publish_ledger,
        metrics.record_file_metrics,
        ingest.strict_batch_load,
    ],
)
def test_publishing_is_idempotent(spark, odd_dir, tmp_path, job):
    tables = available_tables(spark, odd_dir)
    assert collect_sorted_tuples(
        job(spark, tables, str(tmp_path))
    ) == collect_sorted_tuples(job(spark, tables, str(tmp_path)))


def test_cycle_downloads_loads_and_can_be_retried(
    spark, tmp_path, landing, warehouse, monkeypatch
):
    file_names = [FIRST, TRANSLATED, SECOND, THIRD]
    write_lines(
        tmp_path / "lists/list_name=master/all",
        [f"1 ab http://feed.example/{name}.zip" for name in file_names],
    )
    for name in file_names:
        write_archive(tmp_path / "mirror", name, make_lines_for_file(name, 2))
    paths = str(tmp_path / "lists"), str(landing), warehouse.root.uri
    options = cycle.CycleOptions(
        *paths, DownloadRange("2024-03-01"), mirror=str(tmp_path / "mirror")
    )

    assert collect_sorted_tuples(
        cycle.run_cycle(spark, options, utc(2024, 3, 1, 0, 20))
    ) == [(3, 3, 3, 6, 3, 6)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(cycle, "refresh_download_metrics", stop)
        cycle.run_cycle(spark, options, RUN_AT)
    assert THIRD not in stored(warehouse)
    assert collect_sorted_tuples(cycle.run_cycle(spark, options, RUN_AT)) == [
        (0, 4, 1, 2, 4, 8)
    ]
    assert collect_sorted_tuples(cycle.run_cycle(spark, options, RUN_AT)) == [
        (0, 4, 0, 0, 4, 8)
    ]
    status_totals_df = (
        audit.reconcile_files(spark, warehouse.tables())
        .groupBy("status")
        .agg(F.sum("stored_rows"))
    )
    assert collect_sorted_tuples(status_totals_df) == [("ok", 8)]


def test_failed_downloads_are_recorded_and_retried_with_custom_suffixes(
    spark, tmp_path, landing, warehouse
):
    missing_file = "20240301000000.en.tsv"
    present_file = "20240301001500.mt.tsv"
    listing_lines = [
        f"1 ab http://feed.example/{name}.zip" for name in (missing_file, present_file)
    ]
    write_lines(tmp_path / "lists/list_name=master/all", listing_lines)
    paths = str(tmp_path / "lists"), str(landing), warehouse.root.uri
    options = cycle.CycleOptions(
        *paths, DownloadRange("2024-03-01"), mirror=str(tmp_path / "mirror")
    )

    def read_failed_attempts():
        return dict(
            collect_sorted_tuples(
                warehouse.failed_downloads.read().select("file_name", "attempts")
            )
        )

    with spark_settings(
        spark,
        {settings.ENGLISH_SUFFIX: ".en.tsv", settings.TRANSLINGUAL_SUFFIX: ".mt.tsv"},
    ):
        with pytest.raises(OSError, match="every download failed"):
            cycle.run_cycle(spark, options, RUN_AT)
        assert (
            read_failed_attempts() == {missing_file: 1, present_file: 1}
            and warehouse.chosen_downloads.read().count() == 2
        )
        for name, remaining_failures in (
            (present_file, {missing_file: 2}),
            (missing_file, {}),
        ):
            write_archive(
                tmp_path / "mirror",
                name,
                make_lines_for_file(name.replace("mt", "translation"), 1),
            )
            cycle.run_cycle(spark, options, RUN_AT)
            assert read_failed_attempts() == remaining_failures
    assert read_ledger_row_counts(warehouse) == {missing_file: 1, present_file: 1}
