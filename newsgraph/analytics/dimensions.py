"""Reports on content-analysis dimensions: maximum scores, rates and correlation with tone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.scores import WORD_COUNT_PREFIX, score_per_dimension
from newsgraph.functions.values import is_finite, non_empty
from newsgraph.operators.correlation import sparse_correlations
from newsgraph.parsing.codebook import dimension_names
from newsgraph.sources.tables import Tables, read_articles, read_table


def _explode_scores(records: DataFrame, *columns: str) -> DataFrame:
    return records.select(*columns, F.inline("scores")).filter(
        non_empty("dim_id") & is_finite("score")
    )


def max_score_per_dimension(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the maximum finite score for each dimension, in descending order."""
    max_scores = (
        _explode_scores(read_articles(spark, tables))
        .groupBy("dim_id")
        .agg(F.max("score").alias("highest_score"))
    )
    return max_scores.orderBy(F.desc("highest_score"), "dim_id")


def named_dimension_rates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each dimension's codebook name, mean score and rate per 1,000 words in English and translated articles."""
    records = (
        read_articles(spark, tables)
        .select("record_id.translingual", "tone.word_count", "scores")
        .filter("translingual IS NOT NULL AND word_count > 0")
    )
    score_totals = (
        _explode_scores(records, "translingual")
        .groupBy("dim_id", "translingual")
        .agg(F.count("*").alias("entries"), F.sum("score").alias("total"))
    )
    word_totals = records.groupBy("translingual").agg(
        F.sum("word_count").alias("words")
    )
    return (
        score_totals.join(F.broadcast(word_totals), "translingual")
        .join(
            dimension_names(read_table(spark, tables, "codebook_lines")),
            "dim_id",
            "left",
        )
        .selectExpr(
            "dim_id",
            "translingual",
            "value_type",
            "dictionary_name",
            "dimension_name",
            "entries",
            "total / entries AS avg_score",
            "1000 * total / words AS per_1000_words",
        )
    )


def dimension_tone_correlation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the correlation between tone and each word-count dimension's per-word rate, across all articles."""
    records = (
        read_articles(spark, tables, spread=True)
        .filter(is_finite("tone.tone") & (F.col("tone.word_count") > 0))
        .select(F.col("tone.tone").alias("target"), "tone.word_count", "scores")
    )
    rates = (
        records.select("target", "word_count", F.inline(score_per_dimension()))
        .filter(F.col("dim_id").startswith(WORD_COUNT_PREFIX))
        .withColumn("value", F.col("score") / F.col("word_count"))
    )
    return sparse_correlations(rates, records, "dim_id")
