"""Ranking and order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgraph.operators.materialise import materialise

# Values are bucketed into log-scale bands with a relative width of about 1 / _BAND_RESOLUTION.
_BAND_RESOLUTION = 256


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit within each input partition before the shuffle, so even a large group shuffles at most
    ``count`` rows per partition.
    """
    rank_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= count)


def top_value_by_weight(value_col: str, weight_col: str) -> Column:
    """Build an aggregate that selects the non-null value with the highest weight. Ties go to the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(weight_col), value_col))
    )[value_col]


def values_at_ranks(
    rows: DataFrame,
    key_col: str,
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics over each key's finite, non-null values.

    ``rank_fns`` maps each output column name to a function that takes the value count and returns a 1-based rank.
    To avoid sorting a whole key in one task, values are bucketed into narrow bands. Cumulative counts identify the
    bands that contain the requested ranks, and only those bands are sorted.
    """
    band = (
        F.signum(value_col) * F.floor(F.log1p(F.abs(value_col)) * _BAND_RESOLUTION)
    ).cast("int")
    value_counts = materialise(
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(key_col, value_col)
        .count()
        .withColumn("band", band)
    )

    key_window = Window.partitionBy(key_col)
    preceding_count = F.sum("in_band").over(key_window.orderBy("band")) - F.col(
        "in_band"
    )
    target_bands = (
        value_counts.groupBy(key_col, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumns(
            {"before": preceding_count, "total": F.sum("in_band").over(key_window)}
        )
        .withColumn(
            "ranks",
            F.array(
                *(
                    rank_fn(F.col("total")) - F.col("before")
                    for rank_fn in rank_fns.values()
                )
            ),
        )
        .filter(F.exists("ranks", lambda rank: rank.between(1, F.col("in_band"))))
        .select(key_col, "band", "ranks")
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(key_col, "band").orderBy(value_col)
    )
    ranked_df = value_counts.join(target_bands, [key_col, "band"]).withColumn(
        "reached", cumulative_count
    )
    aggregates = (
        F.min(
            F.when(
                F.col("ranks")[position].between(1, F.col("reached")), F.col(value_col)
            )
        ).alias(name)
        for position, name in enumerate(rank_fns)
    )
    return ranked_df.groupBy(key_col).agg(*aggregates)
