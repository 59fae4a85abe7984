"""Batch and streaming readers for the landing folder, which holds downloaded record files as raw text."""

from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from newsgraph.functions.filenames import is_in_files, is_record_file
from newsgraph.schema import LANDED_FILE_SCHEMA
from newsgraph.settings import record_suffixes
from newsgraph.sources.filesystem import Folder
from newsgraph.sources.transfer import resolve_filesystem


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name, size and modification time of each file in ``folder``. A missing folder yields no rows.

    Spark's ``binaryFile`` source is not used because it skips empty files, which still count as downloaded.
    """
    filesystem, path = resolve_filesystem(Folder(spark, folder).qualified_uri())
    files = [
        entry
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        if entry.is_file
    ]
    columns = [
        [file.base_name for file in files],
        [file.size for file in files],
        [file.mtime for file in files],
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(LANDED_FILE_SCHEMA))
    )


def _read_lines(reader, landing_dir: str) -> DataFrame:
    # Split on line feeds only; by default a stray carriage return inside a quotation would also end the record.
    text_df = reader.options(
        lineSep="\n", pathGlobFilter=f"*{{{','.join(record_suffixes())}}}"
    ).text(landing_dir)
    return text_df.selectExpr(
        "_metadata.file_name", "_metadata.file_size", "value AS line"
    )


def read_landed_lines(
    spark: SparkSession, landing_dir: str, file_names: Iterable[str]
) -> DataFrame:
    """Read the given record files as (``file_name``, ``file_size``, ``line``) rows. Other files are not opened."""
    return _read_lines(spark.read, landing_dir).where(is_in_files(file_names))


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that prevent files from being skipped because of an old modification time."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )


def stream_landed_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of all record files as they arrive in the landing folder."""
    return _read_lines(
        spark.readStream.options(**stream_options(files_per_batch)), landing_dir
    ).where(is_record_file())
