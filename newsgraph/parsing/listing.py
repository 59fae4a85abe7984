"""Read and parse the feed's file listings, whose lines have the format ``<bytes> <checksum> <url>``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.filenames import ARCHIVE_SUFFIX, is_record_file
from newsgraph.settings import record_suffixes

MASTER = "master"
LAST_UPDATE = "last_update"

# Reads the lines of a single listing by name, since a run needs only one and the master listing is large.
ListReader = Callable[[str], DataFrame]


def saved_lists(spark: SparkSession, lists_dir: str) -> ListReader:
    """Return a reader for text listings, one file per family, in partitions such as ``lists_dir``/list_name=master."""
    return lambda list_name: spark.read.text(f"{lists_dir}/list_name={list_name}").toDF(
        "line"
    )


def table_list_reader(listing: DataFrame) -> ListReader:
    """Return a reader for listings stored as (``list_name``, ``line``) rows in a single table."""
    return lambda list_name: listing.filter(F.col("list_name") == list_name).select(
        "line"
    )


def parse_archive_listing(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the ``url`` and ``file_name`` of the record file it lists, dropping all other lines."""
    has_three_fields = F.col("line").rlike(r"^[^ ]*+ [^ ]*+ [^ /]*+/[^ ]*+\z")
    file_name = F.expr(
        f"substring_index(left(line, length(line) - {len(ARCHIVE_SUFFIX)}), '/', -1)"
    )
    is_english, is_translated = (
        F.col("line").endswith(suffix + ARCHIVE_SUFFIX) for suffix in record_suffixes()
    )
    return (
        lines.filter((is_english | is_translated) & has_three_fields)
        .withColumns(
            {"url": F.substring_index("line", " ", -1), "file_name": file_name}
        )
        .filter(is_record_file())
        .drop("line")
    )
