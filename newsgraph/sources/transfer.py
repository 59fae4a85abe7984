"""Single-file download and extraction helpers that run inside Spark tasks.

Files are streamed in chunks and renamed to their final name only when complete, so a task can safely fail, be retried
or run twice concurrently.
"""

import hashlib
import http.client
import shutil
import sys
import time
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

CHUNK_BYTES = 1024 * 1024
TIMEOUT_SECONDS = 60
WEB_SCHEMES = ("http://", "https://")

# Backoff in seconds before each retry of an HTTP request after a transient failure.
RETRY_DELAYS = (1, 4)
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write to a unique hidden temporary file and rename it to ``name`` if the block succeeds."""
    filesystem, folder_path = resolve_filesystem(folder_uri)
    filesystem.create_dir(folder_path)
    temp_path = f"{folder_path}/.partial-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{folder_path}/{name}")


def _open_url(url: str) -> BinaryIO:
    if url.startswith(WEB_SCHEMES):
        return urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    filesystem, path = resolve_filesystem(url)
    return filesystem.open_input_stream(path, compression=None)


class _DownloadSourceError(Exception):
    """Raised when reading from the download source fails, as opposed to writing to the target storage."""


def _iter_url_chunks(url: str) -> Iterator[bytes]:
    try:
        with _open_url(url) as source:
            while chunk := source.read(CHUNK_BYTES):
                yield chunk
            # A truncated HTTP response ends without raising, so check for bytes remaining from its Content-Length.
            if getattr(source, "length", None):
                raise http.client.IncompleteRead(b"", source.length)
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise _DownloadSourceError(
            f"{type(error).__name__} {getattr(error, 'code', '')}".strip()
        ) from error


def download(url: str, folder_uri: str, name: str) -> dict:
    """Download a URL to a folder. Return ``size_bytes``, or ``error`` if the request fails. Storage errors raise."""
    retry_delays = list(RETRY_DELAYS) if url.startswith(WEB_SCHEMES) else []
    while True:
        try:
            with create_file(folder_uri, name) as target:
                return {"size_bytes": sum(map(target.write, _iter_url_chunks(url)))}
        except _DownloadSourceError as error:
            if not retry_delays or getattr(error.__cause__, "code", None) not in (
                None,
                *_RETRYABLE_STATUSES,
            ):
                return {"error": str(error)}
        time.sleep(retry_delays.pop(0))


def unpack(archive_uri: str, folder_uri: str, name: str) -> dict:
    """Extract ZIP member ``name`` to a folder. Return ``size_bytes``, or ``error`` if it is missing or corrupt.

    Other members are ignored, which prevents path traversal from a malicious archive.
    """
    filesystem, path = resolve_filesystem(archive_uri)
    try:
        with filesystem.open_input_file(path) as archive_file, zipfile.ZipFile(
            archive_file
        ) as archive:
            with archive.open(name) as source, create_file(folder_uri, name) as target:
                shutil.copyfileobj(source, target, CHUNK_BYTES)
                return {"size_bytes": target.tell()}
    except KeyError:
        return {"error": "MissingMember"}
    except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return {"error": "BadZipFile"}


def _delete_if_exists(uri: str) -> None:
    filesystem, path = resolve_filesystem(uri)
    with suppress(FileNotFoundError):
        filesystem.delete_file(path)


def unpack_own(archive_uri: str, folder_uri: str, name: str) -> dict:
    """Extract an archive created by this run and delete it on success. Safe to retry after both steps are done."""
    try:
        result = unpack(archive_uri, folder_uri, name)
    except FileNotFoundError:
        return {"size_bytes": fingerprint(f"{folder_uri}/{name}")["size_bytes"]}
    if "error" not in result:
        _delete_if_exists(archive_uri)
    return result


def land(url: str, folder_uri: str, name: str) -> dict:
    """Download an archive to a unique hidden file, extract ``name`` to the same folder, and delete the archive."""
    archive_name = f".archive-{uuid.uuid4().hex}"
    result = download(url, folder_uri, archive_name)
    try:
        return (
            result
            if "error" in result
            else unpack(f"{folder_uri}/{archive_name}", folder_uri, name)
        )
    finally:
        _delete_if_exists(f"{folder_uri}/{archive_name}")


def land_from_web(url: str, folder_uri: str, name: str) -> dict:
    """Call :func:`land` for HTTP(S) URLs only, so an untrusted URL cannot make the cluster read its own storage."""
    return (
        land(url, folder_uri, name)
        if url.startswith(WEB_SCHEMES)
        else {"error": "NotAWebAddress"}
    )


def fingerprint(uri: str) -> dict:
    """Compute the ``size_bytes``, ``line_count`` and ``content_md5`` of a file."""
    size_bytes = 0
    line_count = 0
    digest = hashlib.md5(usedforsecurity=False)
    with _open_url(uri) as file:
        while chunk := file.read(CHUNK_BYTES):
            size_bytes, line_count = size_bytes + len(chunk), line_count + chunk.count(
                b"\n"
            )
            digest.update(chunk)
    return {
        "size_bytes": size_bytes,
        "line_count": line_count,
        "content_md5": digest.hexdigest(),
    }
