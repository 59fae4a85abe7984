"""Tests for WARC reading and writing. The pages and corrupt archives defined here are synthetic."""

import gzip
import hashlib
import io
import random

import pytest

from newsgraph.llm.queries import archive_pages
from newsgraph.llm.queries_sql import ARCHIVE_INDEX_SQL
from newsgraph.llm.warc import (
    index_archives,
    list_archives,
    read_archives,
    write_archives,
)
from newsgraph.llm.warc_records import read_records
from tests.llm.support import (
    PAGE_SCHEMA,
    assert_agrees_with_sql,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


def make_gzip_member(block, *headers, length=None):
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            *headers,
            f"content-length: {len(block) if length is None else length}",
        ]
    )
    return gzip.compress(header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def read(*members, max_bytes=10**6):
    return list(read_records(io.BytesIO(b"".join(members)), max_bytes))


def test_records_are_framed_by_content_length_regardless_of_payload():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        make_gzip_member(b"inner"),
        random.Random(11).randbytes(300_000),
        b"0" * 900_000,
    ]
    members = [
        make_gzip_member(
            block, f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"
        )
        for block in blocks
    ]
    offsets = [len(b"".join(members[:count])) for count in range(len(members))]
    actual = [
        (record.offset, record.payload, record.error) for record in read(*members)
    ]
    assert actual == [
        (offset, block, None) for offset, block in zip(offsets, blocks, strict=True)
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            make_gzip_member(b"abc", f"WARC-Block-Digest: sha1:{'A' * 32}"),
            "wrong block digest",
        ),
        (
            make_gzip_member(b"abc", "WARC-Payload-Digest: nonsense"),
            "wrong payload digest",
        ),
        (make_gzip_member(b"abc", length=2), "wrong content length"),
        (make_gzip_member(b"abc", length=9), "wrong content length"),
        (make_gzip_member(b"abc", length="many"), "no content length"),
        (make_gzip_member(b"0" * 2_000_000), "too large"),
        (gzip.compress(b"not a record"), "no WARC header"),
        (make_gzip_member(b"abc")[:-8] + bytes(8), "broken gzip member"),
        (
            make_gzip_member(random.Random(12).randbytes(999))[:500],
            "broken gzip member",
        ),
        (b"stray bytes", "broken gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_losing_adjacent_records(damaged, error):
    before, corrupt_record, after = read(
        make_gzip_member(b"before"), damaged, make_gzip_member(b"after")
    )
    assert (before.payload, after.payload, after.error) == (b"before", b"after", None)
    assert corrupt_record.error.startswith(error) and read(damaged)[0].error.startswith(
        error
    )


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, any_size):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\n</p>" * 300_000
    rows = [
        (1, "http://a/\r\nWARC-Type: x", large_html),
        (9, None, large_html),
        (9, None, large_html),
        (None, "", large_html),
    ]
    rows += [
        (3, "u", small_html),
        (4, "u", small_html),
        (5, "u", None),
        (6, "u", ""),
        (None, "u", huge_html),
        (None, "u", huge_html),
    ]
    output_dir = tmp_path / "an archive"
    write_archives(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)),
        str(output_dir),
        archive_bytes=600,
    )
    (output_dir / "of-a-lost-task.warc.gz").write_bytes(
        make_gzip_member(b"never committed")
    )
    archives = list_archives(spark, str(output_dir))

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        record_fields = ("revisit", 9) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
                None,
            )
        )
    assert collect_sorted_tuples(
        index_archives(archives).drop("path", "offset")
    ) == sorted(expected, key=repr)
    records = collect_dicts(read_archives(archives))
    assert {record["payload"].decode() for record in records} == {
        large_html,
        small_html,
        huge_html,
        "",
    }
    assert "http://a/%0D%0AWARC-Type:%20x" in {record["url"] for record in records}
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.")
        for path in output_dir.glob("*.warc.gz")
    )


def test_reads_directory_recursively_when_manifest_is_missing(spark, tmp_path):
    segment_dir = tmp_path / "a crawl" / "segment"
    segment_dir.mkdir(parents=True)
    (segment_dir / "0.warc.gz").write_bytes(
        make_gzip_member(b"a", "WARC-Type: resource")
        + make_gzip_member(b"", "WARC-Type: revisit")
    )
    index_df = index_archives(list_archives(spark, str(segment_dir.parent))).select(
        "record_type", "payload_bytes", "error"
    )
    assert collect_sorted_tuples(index_df) == [
        ("resource", 1, None),
        ("revisit", None, "response not found"),
    ]


def test_archive_index_matches_sql_on_sample_data(spark, sample_dir):
    assert_agrees_with_sql(
        archive_pages(spark, sample_dir), ARCHIVE_INDEX_SQL, sample_dir
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(archive_pages(spark, {"pages": table(spark, PAGE_SCHEMA, [])}))
        == []
    )
