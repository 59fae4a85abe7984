import pytest

from newsgraph.plans.reclaim import reclaim_tables
from newsgraph.schema import LONG, struct
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.versioned import VersionedTable
from tests.support import collect_sorted_tuples


def make_id_table(spark, folder):
    return VersionedTable(Folder(spark, str(folder)), struct(id=LONG))


@pytest.fixture
def replaced(spark, tmp_path):
    """Return a table written with five rows and then overwritten with three."""
    table = make_id_table(spark, tmp_path)
    for row_count in (5, 3):
        table.replace(spark.range(row_count).coalesce(1))
    return table


def test_superseded_files_are_logged_in_dry_run_and_deleted_once(
    spark, replaced, tmp_path, caplog
):
    (superseded_file,) = tmp_path.glob("write_no=0/*.parquet")
    size_bytes = superseded_file.stat().st_size

    assert collect_sorted_tuples(
        reclaim_tables(spark, {"t": replaced}, dry_run=True)
    ) == [("t", 3, 8, 0, 0)]
    assert superseded_file.name in caplog.text and superseded_file.exists()
    assert collect_sorted_tuples(reclaim_tables(spark, {"t": replaced})) == [
        ("t", 3, 3, 1, size_bytes)
    ]
    assert collect_sorted_tuples(reclaim_tables(spark, {"t": replaced})) == [
        ("t", 3, 3, 0, 0)
    ]


def test_files_from_another_run_are_logged_but_not_deleted(
    spark, replaced, tmp_path, caplog
):
    assert collect_sorted_tuples(
        reclaim_tables(spark, {"t": make_id_table(spark, tmp_path)})
    ) == [("t", 3, 8, 0, 0)]
    assert "Left in t for its owner" in caplog.text


def test_in_progress_write_is_counted_but_not_deleted(spark, replaced, tmp_path):
    with replaced.log.commit() as snapshot:
        spark.range(2).write.parquet(
            f"{tmp_path}/write_no={snapshot.last}/_temporary/0/attempt"
        )
        assert collect_sorted_tuples(
            reclaim_tables(spark, {"t": replaced}).drop("bytes_freed")
        ) == [("t", 3, 5, 1)]


def test_unwritten_table_reports_zero_counts(spark, tmp_path):
    assert collect_sorted_tuples(
        reclaim_tables(spark, {"t": make_id_table(spark, tmp_path / "absent")})
    ) == [("t", 0, 0, 0, 0)]
