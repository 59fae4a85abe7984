"""Outlet similarity and clustering based on theme profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.values import distinct_values, non_empty
from newsgraph.operators.materialise import materialise, materialise_with_stats
from newsgraph.operators.neighbours import nearest_neighbours
from newsgraph.operators.skew import join_lookup
from newsgraph.operators.vectors import with_sparse_features
from newsgraph.sources.tables import Tables, read_articles

MIN_RECORDS = 5


def build_theme_profiles(articles: DataFrame) -> DataFrame:
    """Build a sparse theme vector for each outlet with at least ``MIN_RECORDS`` themed articles.

    ``terms`` holds the themes and ``weights`` their L2-normalised counts. Each row has one entry per theme,
    regardless of how many articles the outlet has.
    """
    return (
        articles.filter(non_empty("source_name"))
        .select(
            "source_name",
            F.posexplode(distinct_values("themes_v1")).alias("position", "theme"),
        )
        .groupBy("source_name", "theme")
        .agg(
            F.count("*").cast("double").alias("holding"),
            F.count_if(F.col("position") == 0).alias("records"),
        )
        .groupBy("source_name")
        .agg(
            F.sum("records").alias("records"),
            F.sqrt(F.sum(F.col("holding") ** 2)).alias("norm"),
            F.sort_array(F.collect_list(F.struct("theme", "holding"))).alias("mix"),
        )
        .filter(F.col("records") >= MIN_RECORDS)
        .selectExpr(
            "source_name",
            "records",
            "mix.theme AS terms",
            "transform(mix.holding, n -> n / norm) AS weights",
        )
    )


def similar_sources(
    spark: SparkSession, tables: Tables, count: int = 5, tolerance: float = 0.04
) -> DataFrame:
    """Find each outlet's nearest neighbours by theme profile, accurate to within ``tolerance`` at each rank."""
    profiles = build_theme_profiles(read_articles(spark, tables)).withColumnRenamed(
        "source_name", "key"
    )
    neighbours = nearest_neighbours(profiles, count, tolerance)
    return neighbours.select(
        F.col("key").alias("source_name"), "rank_no", "neighbour", "similarity"
    )


def _explode_profiles(profiles: DataFrame) -> DataFrame:
    entries = F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
    return profiles.select("*", entries).drop("terms", "weights")


def cluster_sources(
    spark: SparkSession, tables: Tables, clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster outlets with k-means and compute each outlet's exact distance from its cluster's mean profile."""
    profiles = materialise_with_stats(
        build_theme_profiles(read_articles(spark, tables))
    )
    if not profiles.count:
        return profiles.rows.selectExpr(
            "source_name", "records", "0 AS cluster_no", "0D AS centre_distance"
        )
    entries = F.arrays_zip(
        F.col("terms").alias("term"), F.col("weights").alias("weight")
    )
    themes = _explode_profiles(profiles.rows).select("term")
    features, _ = with_sparse_features(
        profiles.rows.withColumn("entries", entries), themes
    )
    # The row solver handles inputs with fewer distinct profiles than clusters.
    model = KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster_no").fit(
        features
    )
    assignments = materialise(model.transform(features).drop("features"))

    term_sums = materialise_with_stats(
        _explode_profiles(assignments)
        .groupBy("cluster_no", "term")
        .agg(F.sum("weight").alias("term_sum"))
    )
    squared_norms = term_sums.rows.groupBy("cluster_no").agg(
        F.sum(F.col("term_sum") ** 2).alias("squared_sum")
    )
    cluster_stats = (
        assignments.groupBy("cluster_no")
        .agg(F.count("*").alias("size"))
        .join(squared_norms, "cluster_no")
    )
    # |p - m|^2 = 1 - 2 p.m + |m|^2, which only requires the themes present in the outlet's profile.
    squared_distance = "1 - 2 * overlap / size + squared_sum / size / size"
    return (
        join_lookup(_explode_profiles(assignments), term_sums, ["cluster_no", "term"])
        .groupBy("source_name", "records", "cluster_no")
        .agg(F.sum(F.col("weight") * F.col("term_sum")).alias("overlap"))
        .join(F.broadcast(cluster_stats), "cluster_no")
        .selectExpr(
            "source_name",
            "records",
            "cluster_no",
            f"sqrt(greatest({squared_distance}, 0)) AS centre_distance",
        )
    )
