"""Correlation of many sparse features with a single target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sparse_correlations(
    entries: DataFrame, targets: DataFrame, feature_col: str
) -> DataFrame:
    """Compute each feature's Pearson ``correlation`` with the target, treating absent features as 0.

    ``targets`` holds the ``target`` of every observation. ``entries`` has one row (feature, ``value``, ``target``)
    per feature present in an observation, and the output column ``records`` counts these rows. Zeros are never
    materialised: the central moments of the entries are adjusted for them instead. The correlation is null if the
    feature or the target is constant.
    """
    target_stats = F.struct(
        F.count("*").alias("size"),
        F.avg("target").alias("mean"),
        F.stddev_pop("target").alias("spread"),
        (F.min("target") < F.max("target")).alias("varies"),
    )
    return (
        entries.groupBy(feature_col)
        .agg(
            F.count("*").alias("records"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.avg("target").alias("target_mean"),
            F.covar_pop("value", "target").alias("covariance"),
        )
        .withColumn("overall", targets.agg(target_stats).scalar())
        .selectExpr(
            feature_col,
            "records",
            "least(records / overall.size, 1) AS share",
            "overall.varies AND (lowest < highest OR (records < overall.size AND lowest <> 0)) AS both_vary",
            "share * (covariance + mean * (target_mean - overall.mean)) AS joint",
            "sqrt(share * (variance + (1 - share) * mean * mean)) * overall.spread AS separate",
        )
        .selectExpr(
            feature_col,
            "records",
            "if(both_vary, try_divide(joint, separate), NULL) AS correlation",
        )
    )
