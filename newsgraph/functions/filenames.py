"""Parse the timestamp, family and batch key from record file names.

A record file name consists of a valid 14-digit UTC timestamp (yyyyMMddHHmmss) followed by its family's suffix.
All expressions read the ``file_name`` column.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgraph.functions.literals import parse_timestamp
from newsgraph.settings import record_suffixes

ENGLISH = "eng"
TRANSLINGUAL = "translingual"
ARCHIVE_SUFFIX = ".zip"
TIMESTAMP_DIGITS = 14
FEED_INTERVAL_SECONDS = 15 * 60

# Length of the timestamp prefix shared by all files in a batch.
BATCH_KEY_DIGITS = {"15min": 12, "hourly": 10, "daily": 8}
PERIOD_SECONDS = {
    "15min": FEED_INTERVAL_SECONDS,
    "hourly": 60 * 60,
    "daily": 24 * 60 * 60,
}

_FILENAME_PATTERN = re.compile(r"[0-9]{14}[\w.-]+")


def validate_period(period: str) -> str:
    """Return a batch period unchanged, or raise ``ValueError`` if it is unknown."""
    if period not in BATCH_KEY_DIGITS:
        raise ValueError(
            f"the batch period must be one of {', '.join(BATCH_KEY_DIGITS)}, not {period!r}"
        )
    return period


def file_stamp() -> Column:
    """Return the file name's timestamp prefix as a string."""
    return F.substring("file_name", 1, TIMESTAMP_DIGITS)


def file_suffix() -> Column:
    """Return the part of the file name after the timestamp prefix."""
    return F.expr(f"substring(file_name, {TIMESTAMP_DIGITS + 1})")


def file_timestamp() -> Column:
    """Parse the file name's timestamp prefix, returning null if it is invalid."""
    return F.expr(parse_timestamp(f"substring(file_name, 1, {TIMESTAMP_DIGITS})"))


def is_record_file() -> Column:
    """Check whether the file name is a valid timestamp followed by a record file suffix."""
    return file_suffix().isin(*record_suffixes()) & file_timestamp().isNotNull()


def is_translingual() -> Column:
    """Check whether the file contains machine-translated articles."""
    return file_suffix() == record_suffixes()[1]


def family_name(translingual: Column) -> Column:
    """Map a translingual flag to its family name, preserving nulls."""
    return F.when(translingual, TRANSLINGUAL).when(~translingual, ENGLISH)


def file_family() -> Column:
    """Return the name of the file's family."""
    return family_name(is_translingual())


def batch_key(period: str) -> Column:
    """Return the timestamp prefix that identifies the file's batch for the given period."""
    return F.substring("file_name", 1, BATCH_KEY_DIGITS[validate_period(period)])


def is_in_files(file_names: Iterable[str]) -> Column:
    """Build a predicate matching the given record files that file scans can use for pruning."""
    names = sorted(file_names)
    for name in names:
        if not _FILENAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not the name of a record file")
    return (
        F.expr("file_name IN ('" + "', '".join(names) + "')") if names else F.lit(False)
    )
