"""Read and write WARC archives. Each archive is streamed by one task, so parallelism is limited by the file count.

The archives must be on a file system that PyArrow can access from the executors: a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsgraph.llm.batches import SLICE_BYTES, split_batches
from newsgraph.llm.corpus import sanitize_text
from newsgraph.llm.warc_records import (
    decode_digest,
    format_digest,
    pack_record,
    read_records,
)
from newsgraph.operators.materialise import materialise_as_table
from newsgraph.operators.skew import join_lookup
from newsgraph.settings import shuffle_partitions
from newsgraph.sources.filesystem import Folder

PAGE_ID_HEADER = "WARC-Page-ID"

_MANIFEST = "manifest.parquet"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _record_id(record_type: str, page_id: int | None, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}/{page_id}/{digest}/{date}')}>"


def _serialize_page(
    page_id, url, payload, size, digest, canonical_id, date: str, level: int
) -> bytes:
    record_type = "response" if canonical_id is None else "revisit"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_type, page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_HEADER] = page_id
    if canonical_id is not None:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id("response", canonical_id, digest, date),
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
    )
    return pack_record(headers, http_headers + payload, level)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in zip(*batch.to_pydict().values(), strict=True)
    )
    members = (_serialize_page(*page, date, level) for page in pages)
    for member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        fs, path = FileSystem.from_uri(f"{folder}/{name}")
        with fs.open_output_stream(
            path, compression=None, buffer_size=SLICE_BYTES
        ) as archive:
            bytes_written = archive.write(member)
            while bytes_written < archive_bytes and (member := next(members, None)):
                bytes_written += archive.write(member)
        yield pa.record_batch({"name": [name], "bytes": [bytes_written]})


def write_archives(
    pages: DataFrame,
    output: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 * 1024 * 1024,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and return the archive paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id gets the ``response`` record and
    the other ids get ``revisit`` records that refer to it. Null HTML is written as empty, a missing URL becomes
    ``about:blank``, and a null id sorts lowest. Duplicate rows produce duplicate records, pages are never truncated,
    and empty input produces no archives. Other columns are ignored.

    Each task attempt writes uniquely named files. Spark commits only the names from successful attempts to the
    manifest, so files orphaned by a lost executor are never read.
    """
    payloads = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    keys = {
        "size": F.octet_length("payload"),
        "digest": F.sha1("payload"),
        "check": F.xxhash64("payload"),
    }
    keyed = payloads.withColumns(keys)
    grouped = keyed.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "check")
    canonical_ids = grouped.agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")
    ).where("copies > 1")
    records = (
        join_lookup(keyed, canonical_ids, ["digest", "check"], "left")
        .withColumn("holder", F.nullif("holder", "page_id"))
        .withColumn(
            "payload", F.when(F.col("holder").isNull(), F.col("payload")).otherwise(b"")
        )
        .select(
            "page_id",
            sanitize_text("url").alias("url"),
            "payload",
            "size",
            "digest",
            "holder",
        )
    )
    folder = Folder(pages.sparkSession, output)
    folder.create()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = folder.qualified_uri()
    write = partial(
        _write_partition,
        folder=uri,
        date=date,
        level=level,
        archive_bytes=archive_bytes,
    )
    records.mapInArrow(write, "name string, bytes bigint").write.parquet(
        folder.child(_MANIFEST).uri
    )
    return list_archives(pages.sparkSession, output)


def list_archives(spark: SparkSession, uri: str) -> DataFrame:
    """List each archive's ``path`` from the folder's manifest, falling back to a recursive ``*.warc.gz`` search."""
    folder = Folder(spark, uri)
    if folder.has(_MANIFEST):
        manifest = spark.read.schema("name string").parquet(folder.child(_MANIFEST).uri)
        return manifest.select(
            F.concat(F.lit(f"{folder.qualified_uri()}/"), "name").alias("path")
        )
    files = spark.read.load(
        uri, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], _RECORD_SCHEMA
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], payloads: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as archive:
            for offset, headers, payload, error in read_records(archive, max_bytes):
                digest = decode_digest(headers.get("warc-payload-digest", ""))
                size = None if payload is None else len(payload)
                metadata = (
                    headers.get("warc-type"),
                    headers.get("warc-target-uri"),
                    headers,
                    digest and digest.hex(),
                )
                rows.append(
                    (uri, offset, *metadata, size, payload if payloads else None, error)
                )
                buffered_bytes += (
                    (size or 0) + len(uri) + sum(map(len, headers.values()))
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def read_archives(
    archives: DataFrame, payloads: bool = True, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read the archive at each distinct, non-null ``path`` and return one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``url``, ``headers``, ``payload_digest`` (as declared, in
    hex), ``payload_bytes``, ``payload`` (the raw HTTP body; null unless ``payloads`` is set) and ``error``. ``error``
    is null if the gzip checksum, content length and declared digests are all valid. A corrupt record does not affect
    the others. To guard against decompression bombs, a record over ``max_record_bytes`` is returned with its headers
    and an error but no payload.
    """
    paths = (
        archives.select("path")
        .dropna()
        .repartition(shuffle_partitions(archives.sparkSession), "path")
        .distinct()
    )
    read = partial(_read_partition, payloads=payloads, max_bytes=max_record_bytes)
    return paths.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def index_archives(archives: DataFrame) -> DataFrame:
    """Verify archives and build an index of page locations, resolving revisits to their responses.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` (for a revisit, the page id of its response), ``path``, ``offset`` and ``error``.
    """
    headers = F.col("headers")
    records = read_archives(archives, payloads=False).withColumns(
        {
            "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("bigint"),
            "record_id": headers["warc-record-id"],
            "response_id": F.coalesce(
                headers["warc-refers-to"], headers["warc-record-id"]
            ),
        }
    )
    records = materialise_as_table(records.drop("url", "headers", "payload"))
    revisited = (
        records.where("record_type = 'revisit'").select("response_id").distinct()
    )
    responses = (
        records.where("record_type = 'response'")
        .dropDuplicates(["response_id"])
        .join(revisited, "response_id")
    )
    targets = responses.selectExpr(
        "response_id", "page_id AS target", "payload_bytes AS full_bytes"
    )
    return join_lookup(records, targets, ["response_id"], "left").selectExpr(
        "page_id",
        "if(record_type = 'revisit', full_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', target, NULL) AS refers_to",
        "path",
        "offset",
        "nvl(error, if(record_type = 'revisit' AND full_bytes IS NULL, 'response not found', NULL)) AS error",
    )
