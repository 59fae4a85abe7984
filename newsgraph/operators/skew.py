"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.functions.sketches import lane
from newsgraph.operators.materialise import SizedDataFrame, materialise_with_stats
from newsgraph.settings import rows_per_key, shuffle_partitions

SALT = "salt"

# Any key outside the top 1,000 holds under 0.1% of the rows and is shuffled without salting.
_MAX_HOT_KEYS = 1000

# Streaming rows cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_TASKS = 32


class HotKeys:
    """Detects and salts hot keys, using a single-pass frequent-items sketch that does not shuffle the input rows.

    Keys are identified by hash. Which keys are treated as hot affects only partitioning, never results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._spark = rows.sparkSession
        self._hash = F.xxhash64(*keys)
        self._other_tasks = _STREAM_TASKS if rows.isStreaming else 1
        self._tasks = {} if rows.isStreaming else self._count_tasks(rows)

    def _count_tasks(self, rows: DataFrame) -> dict[int, int]:
        max_rows = rows_per_key(self._spark)
        num_partitions = shuffle_partitions(self._spark)
        # Merge the per-task sketches in two stages so that no task's work grows with the size of the scan.
        sketches = (
            rows.select(self._hash.alias("key_hash"), lane(self._spark))
            .groupBy("lane")
            .agg(
                F.expr(
                    f"approx_top_k(key_hash, {_MAX_HOT_KEYS}, {4 * _MAX_HOT_KEYS})"
                ).alias("keys")
            )
        )
        key_counts = (
            sketches.select(F.inline("keys"))
            .groupBy("item")
            .agg(F.sum("count").alias("count"))
        )
        top_keys = key_counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        return {
            key_hash: min(math.ceil(count / max_rows), num_partitions)
            for key_hash, count in top_keys
            if count > max_rows
        }

    def __bool__(self) -> bool:
        return bool(self._tasks)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._hash.isin(list(self._tasks))

    def _with_tasks(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.withColumn("tasks", F.lit(self._other_tasks))
        task_counts = pa.table(
            {"key_hash": list(self._tasks), "tasks": list(self._tasks.values())}
        )
        joined_df = rows.join(
            F.broadcast(self._spark.createDataFrame(task_counts)),
            self._hash == F.col("key_hash"),
            "left",
        )
        return joined_df.withColumn("tasks", F.coalesce("tasks", F.lit(1))).drop(
            "key_hash"
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a ``salt`` column that splits hot keys. It is independent of row order, so stable across task retries."""
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "tasks")
        return (
            self._with_tasks(rows)
            .withColumn(SALT, F.when(F.col("tasks") > 1, salt).otherwise(0))
            .drop("tasks")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``salt`` value of its key."""
        return (
            self._with_tasks(lookup)
            .withColumn(SALT, F.expr("explode(sequence(0L, tasks - 1))"))
            .drop("tasks")
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    The lookup is materialised and sized first. If it is small it is broadcast; otherwise both sides are shuffled with
    hot keys salted. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedDataFrame) else materialise_with_stats(lookup)
    )
    if sized_lookup.fits_broadcast:
        return rows.join(F.broadcast(sized_lookup.rows), list(on), how)
    hot_keys = HotKeys(rows, on)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(sized_lookup.rows).hint("merge"), [*on, SALT], how)
        .drop(SALT)
    )
