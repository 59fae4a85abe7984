"""Tests for feed downloads. The corrupt archives and malformed listing lines are synthetic."""

import hashlib
import io
import logging
import urllib.error
import urllib.request
import zipfile
from pathlib import Path

import pytest

from newsgraph.parsing.listing import saved_lists
from newsgraph.plans import archives, selection, selection_sql
from newsgraph.plans.selection import DownloadRange
from newsgraph.sources import transfer
from tests.support import (
    assert_matches_sql,
    files_under,
    job_name,
    make_input_tables,
    collect_sorted_tuples,
    utc,
    write_archive,
    write_lines,
)

JOBS = [
    (selection.select_backfill_downloads, selection_sql.SELECT_BACKFILL_DOWNLOADS_SQL),
    (selection.latest_downloads, selection_sql.LATEST_DOWNLOADS_SQL),
    (selection.held_archive_urls, selection_sql.HELD_ARCHIVE_URLS_SQL),
]

OLD = "20240301114500.kg.csv"
HELD = "20240301120000.kg.csv"
TWIN = "20240301120000.translation.kg.csv"
NEXT = "20240301121500.kg.csv"
LAST = "20240301234500.kg.csv"
TOMORROW = "20240302000000.kg.csv"


def url(file_name):
    return f"http://feed.example/{file_name}.zip"


def make_selected_files_df(spark, file_names):
    return spark.createDataFrame(
        [(url(name), name) for name in file_names], "url string, file_name string"
    )


@pytest.fixture
def lists(spark, tmp_path):
    invalid_file_names = ["20241301000000.kg.csv", "20240301121500.events.csv"]
    invalid_lines = [
        "",
        "12 ab",
        url(NEXT),
        *(f"1 ab {url(name)}" for name in invalid_file_names),
    ]
    master_lines = [
        f"1 ab {url(name)}" for name in (OLD, HELD, TWIN, TWIN, NEXT, LAST, TOMORROW)
    ]
    write_lines(tmp_path / "list_name=master/all.txt", invalid_lines + master_lines)
    write_lines(
        tmp_path / "list_name=last_update/newest.txt", invalid_lines + master_lines[1:3]
    )
    return saved_lists(spark, str(tmp_path))


@pytest.fixture
def landed(spark):
    return make_input_tables(
        spark, landed_files=[{"file_name": HELD}, {"file_name": f"{TOMORROW}.zip"}]
    )["landed_files"]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_uses_last_update_list_when_lag_is_under_fifteen_minutes(lists, landed, caplog):
    fresh = utc(2024, 3, 1, 12, 14, 59)
    stale = utc(2024, 3, 1, 12, 15)
    assert collect_sorted_tuples(
        selection.choose_downloads_at(lists, landed, [fresh, stale])
    ) == [
        (fresh, url(TWIN), "last_update", 20240301120000, ".translation.kg.csv.zip"),
        (stale, url(TWIN), "master", 20240301120000, ".translation.kg.csv.zip"),
        (stale, url(NEXT), "master", 20240301121500, ".kg.csv.zip"),
    ]
    assert (
        caplog.text.rindex(url(TWIN))
        < caplog.text.index(url(NEXT))
        < caplog.text.index("2 urls")
    )


@pytest.mark.parametrize(
    ("wanted", "files_held", "expected"),
    [
        (
            DownloadRange("2024-03-01", "2024-03-02", resume=False),
            2,
            [OLD, TWIN, NEXT, LAST],
        ),
        (DownloadRange("2024-03-01", resume=False), 2, [OLD, TWIN]),
        (DownloadRange("2024-03-01"), 0, [OLD, HELD, TWIN]),
    ],
)
def test_selects_downloads_from_range_start_date(
    lists, landed, wanted, files_held, expected
):
    selected_df = selection.choose_downloads(
        lists, landed.limit(files_held), wanted, utc(2024, 3, 1, 12, 5)
    )
    assert [
        name for (name,) in collect_sorted_tuples(selected_df.select("file_name"))
    ] == expected


@pytest.mark.parametrize(
    "dates",
    [("2024-03-02", "2024-03-02"), ("2024-02-30", "now"), ("2024-03-01", "soon")],
)
def test_rejects_invalid_date_ranges(dates):
    with pytest.raises(ValueError):
        DownloadRange(*dates)


def test_download_skips_existing_and_failed_files_and_cleans_up_archives(
    spark, tmp_path
):
    mirror_dir = tmp_path / "a mirror"
    landing_dir = tmp_path / "landed here"
    for name in (HELD, TWIN):
        write_archive(mirror_dir, name, ["from the mirror"])
    write_lines(mirror_dir / f"{NEXT}.zip", ["not an archive"])
    write_lines(landing_dir / HELD, [])

    result_df = archives.download_files(
        make_selected_files_df(spark, [HELD, TWIN, TWIN, NEXT, LAST]),
        str(landing_dir),
        str(mirror_dir),
    )

    assert collect_sorted_tuples(result_df) == [
        (HELD, "held", None, None),
        (TWIN, "unpacked", 16, None),
        (NEXT, "failed", None, "BadZipFile"),
        (LAST, "failed", None, "FileNotFoundError"),
    ]
    assert (
        sorted(path.name for path in landing_dir.iterdir()) == [HELD, TWIN]
        and not (landing_dir / HELD).read_bytes()
    )
    assert len(files_under(mirror_dir)) == 3


def test_download_rejects_local_file_urls(spark, tmp_path):
    write_archive(tmp_path, NEXT, ["private"])
    selected_df = spark.createDataFrame(
        [((tmp_path / f"{NEXT}.zip").as_uri(), NEXT)], "url string, file_name string"
    )
    result_df = archives.download_files(selected_df, str(tmp_path / "landing"))
    assert collect_sorted_tuples(result_df) == [
        (NEXT, "failed", None, "NotAWebAddress")
    ]


def test_unpack_preserves_bytes_and_is_idempotent(spark, tmp_path):
    archive_dir = tmp_path / "packed"
    landing_dir = tmp_path / "landing"
    content = "é\r\n\n\tsame\nsame\n".encode() * 200_000 + b"\xff no line feed"
    archive_dir.mkdir()
    with zipfile.ZipFile(
        archive_dir / f"{NEXT}.zip", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr(NEXT, content)
        archive.writestr("../escaped", "x")

    first_run_df, second_run_df = (
        archives.unpack_archives(spark, str(archive_dir), str(landing_dir))
        for _ in range(2)
    )

    assert collect_sorted_tuples(
        first_run_df.union(second_run_df).select("status")
    ) == [("held",), ("unpacked",)]
    assert files_under(tmp_path) == [f"landing/{NEXT}", f"packed/{NEXT}.zip"]
    assert collect_sorted_tuples(
        archives.fingerprint_files(spark, str(landing_dir))
    ) == [(NEXT, len(content), 800_000, hashlib.md5(content).hexdigest())]


class FakeResponse(io.BytesIO):
    length = 0


@pytest.mark.parametrize(
    ("statuses", "outstanding", "outcome"),
    [
        ([200], 0, {"size_bytes": 4}),
        ([503, 429, 200], 0, {"size_bytes": 4}),
        ([200] * 3, 9, {"error": "IncompleteRead"}),
        ([404, 200], 0, {"error": "HTTPError 404"}),
    ],
)
def test_download_saves_file_only_for_complete_http_response(
    tmp_path, monkeypatch, statuses, outstanding, outcome
):
    status_iter = iter(statuses)
    monkeypatch.setattr(transfer, "RETRY_DELAYS", (0, 0))

    def fake_urlopen(request_url, timeout):
        status = next(status_iter)
        if status != 200:
            raise urllib.error.HTTPError(request_url, status, "", None, None)
        response = FakeResponse(b"body")
        response.length = outstanding
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert transfer.download(url(NEXT), tmp_path.as_uri(), "copy") == outcome
    assert files_under(tmp_path) == ([] if "error" in outcome else ["copy"])


def test_listing_downloads_lazily_and_raises_if_any_url_fails(spark, tmp_path):
    urls = [(tmp_path / name).as_uri() for name in ("english", "translated", "gone")]
    for name in ("english", "translated"):
        write_lines(tmp_path / name, [name])
    read_listing = archives.served_lists(
        spark, {"master": urls[:2], "last_update": urls[1:]}
    )
    assert collect_sorted_tuples(read_listing("master")) == [
        ("english",),
        ("translated",),
    ]
    with pytest.raises(OSError, match="gone"):
        read_listing("last_update")


def test_download_propagates_write_errors(tmp_path):
    write_lines(tmp_path / "a file", ["in the way"])
    with pytest.raises(OSError):
        transfer.download(
            (tmp_path / "a file").as_uri(), (tmp_path / "a file/below").as_uri(), "copy"
        )


def test_unpack_deletes_temporary_archives_and_tolerates_task_retry(spark, tmp_path):
    with archives.archive_folder(spark, str(tmp_path)) as temp_archive_dir:
        write_archive(Path(temp_archive_dir.uri), NEXT, ["line"])
        archives.unpack_archives(spark, temp_archive_dir, str(tmp_path))
        assert files_under(tmp_path) == [NEXT]
        assert transfer.unpack_own(
            f"{temp_archive_dir.qualified_uri()}/{NEXT}.zip", tmp_path.as_uri(), NEXT
        ) == {"size_bytes": 5}


def test_reports_all_new_urls_and_failures_without_logging_config(
    spark, tmp_path, landed, monkeypatch, capsys
):
    names = [
        f"202402{day:02}{hour:02}0000.kg.csv"
        for day in range(1, 11)
        for hour in range(24)
    ]
    write_lines(
        tmp_path / "list_name=master/all.txt", [f"1 ab {url(name)}" for name in names]
    )
    download_range = DownloadRange("2024-02-01", resume=False)
    with monkeypatch.context() as patch:
        patch.setattr(logging.root, "handlers", [])
        selected_df = selection.choose_downloads(
            saved_lists(spark, str(tmp_path)), landed, download_range, utc(2024, 3, 1)
        )
        archives.download_files(
            selected_df, str(tmp_path / "landing"), str(tmp_path / "no mirror")
        )
    stderr = capsys.readouterr().err
    assert (
        all(stderr.count(name) == 2 for name in names)
        and "Selection: 240 urls" in stderr
    )
