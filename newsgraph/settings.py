"""Spark configuration for this library: feed file suffixes, and tuning thresholds that do not affect results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.newsgraph.broadcastBytes"
ROWS_PER_KEY = "spark.newsgraph.rowsPerKey"
ROWS_PER_TASK = "spark.newsgraph.rowsPerTask"
ENGLISH_SUFFIX = "spark.newsgraph.englishSuffix"
TRANSLINGUAL_SUFFIX = "spark.newsgraph.translingualSuffix"


def record_suffixes() -> tuple[str, str]:
    """Return the active session's English and translated record file suffixes (the part after the timestamp)."""
    conf = SparkSession.active().conf
    suffixes = conf.get(ENGLISH_SUFFIX, ".kg.csv"), conf.get(
        TRANSLINGUAL_SUFFIX, ".translation.kg.csv"
    )
    if suffixes[0] == suffixes[1] or not all(
        re.fullmatch(r"[\w.-]+", suffix) for suffix in suffixes
    ):
        raise ValueError(
            f"the file suffixes {suffixes} must differ, and hold only letters, digits and . _ -"
        )
    return suffixes


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(ROWS_PER_KEY, "100000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may hold in memory when grouping keys are nearly unique."""
    return int(spark.conf.get(ROWS_PER_TASK, "750000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles before compute-heavy stages, which AQE must not coalesce by size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
