"""Distributed download and extraction of the feed's archives.

Spark identifies the missing files and distributes them across tasks; each task streams one file at a time. Every job
runs eagerly and returns one row per file with its ``status``.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsgraph.functions.filenames import ARCHIVE_SUFFIX, is_record_file
from newsgraph.operators.materialise import materialise
from newsgraph.parsing.listing import MASTER, ListReader
from newsgraph.reporting import report_each, report_totals
from newsgraph.schema import LONG, TEXT, struct
from newsgraph.sources import transfer
from newsgraph.sources.filesystem import Folder, OwnFolder, scratch_folder
from newsgraph.sources.landing import list_files

HELD = "held"
FETCHED = "fetched"
UNPACKED = "unpacked"
FAILED = "failed"

_TRANSFER_RESULT_SCHEMA = struct(file_name=TEXT, size_bytes=LONG, error=TEXT)
_FINGERPRINT_SCHEMA = struct(
    file_name=TEXT, size_bytes=LONG, line_count=LONG, content_md5=TEXT
)


def _map_files(
    files: DataFrame,
    func: Callable,
    arguments: Sequence[Column],
    result_schema: StructType,
) -> DataFrame:
    """Call ``func`` once per file. The result is materialised so that later actions do not repeat the file I/O."""
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | func(*row["arguments"]) for row in batch.to_pylist()],
                arrow_schema,
            )

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    inputs = files.select(
        "file_name", F.array(*arguments).alias("arguments")
    ).repartition(num_partitions, "file_name")
    return materialise(inputs.mapInArrow(process_batches, result_schema))


def _transfer_files(
    files: DataFrame,
    transfer_func: Callable[..., dict],
    arguments: Sequence[Column],
    success_status: str,
) -> DataFrame:
    results = _map_files(files, transfer_func, arguments, _TRANSFER_RESULT_SCHEMA)
    report_totals(
        f"Files {success_status}",
        results,
        files=F.count("size_bytes"),
        failures=F.count("error"),
    )
    report_each(
        "Failed",
        results.select("file_name", "error").dropna().orderBy("file_name"),
        logging.WARNING,
    )
    status = F.when(F.col("error").isNull(), success_status).otherwise(FAILED)
    return results.select("file_name", status.alias("status"), "size_bytes", "error")


def _with_skipped_files(
    results: DataFrame, files: DataFrame, existing: DataFrame
) -> DataFrame:
    skipped = files.join(existing, "file_name", "semi").select(
        "file_name", F.lit(HELD).alias("status")
    )
    return results.unionByName(skipped, allowMissingColumns=True)


def _base_uri(spark: SparkSession, location: str) -> str:
    is_web = location.startswith(transfer.WEB_SCHEMES)
    return location.rstrip("/") if is_web else Folder(spark, location).qualified_uri()


def _archive_name() -> Column:
    return F.concat("file_name", F.lit(ARCHIVE_SUFFIX))


def unpack_archives(
    spark: SparkSession,
    archives: str | OwnFolder,
    landing_dir: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Extract record file archives into the landing folder, skipping files already there or listed in ``existing``.

    Archives in the run's temporary :func:`archive_folder` are deleted as soon as they are extracted. Others are kept.
    """
    archive_dir, unpack = archives, transfer.unpack
    if isinstance(archives, OwnFolder):
        archive_dir = archives.uri
        unpack = transfer.unpack_own
    files = (
        list_files(spark, archive_dir)
        .select(
            F.regexp_extract("file_name", rf"^(.*)\Q{ARCHIVE_SUFFIX}\E\z", 1).alias(
                "file_name"
            )
        )
        .where(is_record_file())
    )
    landed = list_files(spark, landing_dir).select("file_name")
    existing = (
        landed if existing is None else landed.union(existing.select("file_name"))
    )
    archive_uri = F.concat(F.lit(f"{_base_uri(spark, archive_dir)}/"), _archive_name())
    arguments = [archive_uri, F.lit(_base_uri(spark, landing_dir)), F.col("file_name")]
    return _with_skipped_files(
        _transfer_files(
            files.join(existing, "file_name", "anti"), unpack, arguments, UNPACKED
        ),
        files,
        existing,
    )


def archive_folder(spark: SparkSession, landing_dir: str) -> OwnFolder:
    """Return a hidden subfolder of ``landing_dir`` for one run's archives, deleted when its ``with`` block exits."""
    return OwnFolder(Folder(spark, landing_dir), "_archives")


def download_files(
    selected: DataFrame,
    landing_dir: str,
    mirror: str | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Download each selected (``url``, ``file_name``) not in ``existing`` (by default, the landing folder's files).

    Each task fetches, extracts and deletes one archive at a time. Failed requests and corrupt archives are skipped and
    reported, but write failures raise. ``mirror`` is an alternative base URL or folder to fetch the archives from.
    """
    spark = selected.sparkSession
    existing = list_files(spark, landing_dir) if existing is None else existing
    files = (
        selected.where(is_record_file())
        .groupBy("file_name")
        .agg(F.max("url").alias("url"))
    )
    source = F.col("url")
    transfer_func = transfer.land_from_web
    if mirror:
        source = F.concat(F.lit(f"{_base_uri(spark, mirror)}/"), _archive_name())
        transfer_func = transfer.land
    arguments = [source, F.lit(_base_uri(spark, landing_dir)), F.col("file_name")]
    return _with_skipped_files(
        _transfer_files(
            files.join(existing, "file_name", "anti"),
            transfer_func,
            arguments,
            UNPACKED,
        ),
        files,
        existing,
    )


def download_queue(
    queue: DataFrame,
    landing_dir: str,
    mirror: str | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`download_files` on a backfill queue of ``url`` values, ignoring any that are not record files."""
    file_name = F.regexp_extract("url", rf"/([^/]*)\Q{ARCHIVE_SUFFIX}\E\z", 1)
    return download_files(
        queue.select("url", file_name.alias("file_name")), landing_dir, mirror, existing
    )


def fingerprint_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the size, line count and MD5 checksum of each record file in the landing folder, for verifying copies."""
    uri = F.concat(F.lit(f"{_base_uri(spark, landing_dir)}/"), "file_name")
    return _map_files(
        list_files(spark, landing_dir).where(is_record_file()),
        transfer.fingerprint,
        [uri],
        _FINGERPRINT_SCHEMA,
    )


def served_lists(
    spark: SparkSession, list_urls: Mapping[str, Sequence[str]]
) -> ListReader:
    """Return a reader that downloads a file list from its URLs (one per family) on every call.

    A list with no configured URLs falls back to the master list.
    """

    def download_list(list_name: str) -> DataFrame:
        urls = spark.createDataFrame(
            pa.table({"file_name": list_urls.get(list_name) or list_urls[MASTER]})
        )
        folder = scratch_folder(spark)
        arguments = [
            F.col("file_name"),
            F.lit(folder.qualified_uri()),
            F.md5("file_name"),
        ]
        if (
            failure := _transfer_files(urls, transfer.download, arguments, FETCHED)
            .where(F.col("status") == FAILED)
            .first()
        ):
            raise OSError(
                f"the list {failure.file_name} could not be downloaded: {failure.error}"
            )
        return spark.read.text(folder.uri).toDF("line")

    return download_list
