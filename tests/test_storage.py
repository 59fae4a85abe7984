from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from newsgraph.operators.materialise import materialise
from newsgraph.schema import LONG, RECORD_SCHEMA, struct
from newsgraph.sources.commits import ConcurrentWriteError
from newsgraph.sources.filesystem import (
    Folder,
    OwnFolder,
    checkpoint_folder,
    scratch_folder,
)
from newsgraph.sources.landing import list_files
from newsgraph.sources.store import (
    RecordStore,
    collect_day_partitions,
    with_partitions_from_record_id,
)
from newsgraph.sources.tables import read_articles, register_views
from newsgraph.sources.versioned import VersionedTable, read_published
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    files_under,
    make_df,
    record_id,
    collect_dicts,
    collect_sorted_tuples,
)

MARCH_1, MARCH_2 = 20240301000000, 20240302000000


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(Folder(spark, tmp_path / "a table"), struct(id=LONG))


@pytest.fixture
def store(spark, tmp_path):
    return RecordStore(Folder(spark, tmp_path / "a store"))


@pytest.fixture
def stop_before_marking(monkeypatch):
    """Return a helper that crashes a write after its data files are written but before its commit marker."""
    create_file = Folder.create_file

    def crash_on_commit_marker(folder, name, text=""):
        if name.endswith(".done"):
            raise SimulatedCrash
        create_file(folder, name, text)

    def run_with_crash(write_fn, *args):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "create_file", crash_on_commit_marker)
            write_fn(*args)

    return run_with_crash


def make_partitioned_records(spark, **timestamps_by_doc_id):
    rows = [
        {"record_id": record_id(timestamp, 0), "doc_id": doc_id}
        for doc_id, timestamp in timestamps_by_doc_id.items()
    ]
    return with_partitions_from_record_id(make_df(spark, RECORD_SCHEMA, rows))


def documents(records_df):
    return "".join(
        doc_id for (doc_id,) in collect_sorted_tuples(records_df.select("doc_id"))
    )


def test_unwritten_table_and_store_are_empty(spark, table, store):
    assert table.read().columns == ["id"] and table.read().isEmpty()
    assert store.read().isEmpty() and store.quarantine().isEmpty()
    with pytest.raises(FileNotFoundError):
        read_published(spark, table.root.uri)


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 5 AS id"))
    assert collect_sorted_tuples(table.read()) == [(5,), (6,), (7,)]
    table.clear()
    assert table.read().isEmpty()
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,), (2,)]


def test_failed_and_uncommitted_writes_are_never_visible(
    spark, table, stop_before_marking
):
    table.append(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    stop_before_marking(table.replace, spark.range(5, 6))
    stop_before_marking(table.append, spark.range(6, 7))
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert [Path(uri).name for uri in table.superseded()] == [
        "write_no=1",
        "write_no=2",
        "write_no=3",
    ]


def test_snapshot_finds_latest_write_as_commit_log_grows(table):
    for write_no in range(35):
        table.clear()
        assert table.log.snapshot().last == write_no


def test_writer_removes_only_its_own_superseded_folders(spark, table):
    VersionedTable(table.root, table.schema).append(spark.range(1))
    table.append(spark.range(1))
    table.replace(spark.range(2))
    table.remove_own_superseded()
    assert table.root.find("write_no=*") == ["write_no=0", "write_no=2"]


def test_store_ignores_uncommitted_files(spark, store, stop_before_marking):
    store.append(make_partitioned_records(spark, a=MARCH_1))
    stop_before_marking(store.append, make_partitioned_records(spark, x=MARCH_1))
    stop_before_marking(store.replace, make_partitioned_records(spark, y=MARCH_1))
    stop_before_marking(
        store.rewrite,
        collect_day_partitions(store.read()),
        lambda _: make_partitioned_records(spark, z=MARCH_1),
    )
    assert documents(store.read()) == "a"
    store.append(make_partitioned_records(spark, b=MARCH_1))
    assert documents(store.read()) == "ab"


def test_read_and_rewrite_touch_only_selected_day_partitions(spark, store, tmp_path):
    store.append(make_partitioned_records(spark, a=MARCH_1, b=MARCH_2, c=7))
    files_before = files_under(tmp_path)
    partitions = collect_day_partitions(make_partitioned_records(spark, a=MARCH_1, c=7))
    assert documents(store.read(partitions)) == "ac"
    assert not any("day=2" in path for path in store.read(partitions).inputFiles())

    store.rewrite(partitions, lambda _: make_partitioned_records(spark, d=MARCH_1))
    store.append(make_partitioned_records(spark, e=MARCH_1))

    assert documents(store.read()) == "bde"
    assert set(files_before) <= set(files_under(tmp_path))
    assert (
        documents(
            spark.read.parquet(
                *(uri for uri in store.superseded() if "/records/" in uri)
            )
        )
        == "ac"
    )
    assert len(store.read().inputFiles()) == 3


def test_rewrite_fails_without_overwriting_concurrent_append(spark, store):
    def append_during_rewrite(records_df):
        store.append(make_partitioned_records(spark, b=MARCH_1))
        return records_df

    store.append(make_partitioned_records(spark, a=MARCH_1))
    with pytest.raises(ConcurrentWriteError):
        store.rewrite(collect_day_partitions(store.read()), append_during_rewrite)
    assert documents(store.read()) == "ab"


def test_micro_batch_append_is_idempotent(spark, store):
    for batch_id, doc_id in [(0, "a"), (0, "x"), (1, "b")]:
        store.append(make_partitioned_records(spark, **{doc_id: MARCH_1}), batch_id)
    store.replace(store.read())
    store.append(make_partitioned_records(spark, y=MARCH_1), 1)
    assert documents(store.read()) == "ab"


def test_edge_case_records_survive_round_trip(spark, store, odd_dir):
    articles_df = read_articles(spark, odd_dir)
    store.replace(with_partitions_from_record_id(articles_df))
    assert_same_rows(
        collect_dicts(store.read().select(RECORD_SCHEMA.names)),
        collect_dicts(articles_df),
    )


def test_intermediate_results_are_stored_in_shared_checkpoint_folder(spark):
    shared_dir = Path(urlparse(checkpoint_folder(spark).uri).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    materialised_df = materialise(spark.range(3))
    assert (
        set(checkpoint_dir.iterdir()) - checkpoints_before
        and checkpoint_dir.is_relative_to(shared_dir)
        and materialised_df.count() == 3
    )
    assert Path(urlparse(scratch_folder(spark).uri).path).parent == shared_dir


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_own_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with OwnFolder(Folder(spark, tmp_path), "work") as folder:
        folder.create_file("temporary")
    assert files_under(tmp_path) == ["kept"]


def test_list_files_includes_empty_files(spark, tmp_path):
    folder = tmp_path / "landed here"
    assert list_files(spark, str(folder)).isEmpty()
    (folder / "subfolder").mkdir(parents=True)
    (folder / "empty").touch()
    (folder / "full").write_text("12345")
    assert collect_sorted_tuples(
        list_files(spark, str(folder)).drop("modified_at")
    ) == [("empty", 0), ("full", 5)]


def test_registered_views_can_be_queried_in_sql(spark, odd_dir):
    register_views(spark, odd_dir)
    result_df = spark.sql(
        "SELECT record_id.*, tone.tone FROM articles WHERE array_contains(themes_v2.theme, 'TRADE')"
    )
    assert 0 < result_df.count() < read_articles(spark, odd_dir).count()
