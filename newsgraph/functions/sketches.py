"""Quantile sketches with a two-stage merge, so that per-task work does not grow with the size of a scan.

Group by :func:`lane` and aggregate with :func:`quantile_sketch`, then merge the results with :func:`merged_quantiles`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsgraph.settings import shuffle_partitions


def lane(spark: SparkSession) -> Column:
    """Return the bucket that a task's sketches are assigned to for the first-stage merge."""
    return (F.spark_partition_id() % shuffle_partitions(spark)).alias("lane")


def quantile_sketch(value: str, rank_error: float) -> str:
    """Build a SQL aggregate for a KLL sketch with an error bound below ``rank_error / 3`` at 99% confidence."""
    return f"kll_sketch_agg_double({value}, {round(10 / rank_error)})"


def merged_quantiles(sketch: str, ranks: Sequence[float]) -> str:
    """Build a SQL aggregate that merges sketches and returns an array of the quantiles at ``ranks`` (0 to 1).

    At least one sketch must be non-empty.
    """
    return f"kll_sketch_get_quantile_double(kll_merge_agg_double({sketch}), array({', '.join(f'{r}D' for r in ranks)}))"
