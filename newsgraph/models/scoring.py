"""Article models based on content-analysis scores, trained on earlier articles and applied to later ones.

Both models are fitted on all training rows using sparse vectors of all dimensions. Elastic net regularisation handles
feature selection.
"""

import math
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.scores import WORD_COUNT_PREFIX, score_per_dimension
from newsgraph.functions.times import to_utc
from newsgraph.operators.vectors import with_sparse_features
from newsgraph.sources.tables import Tables, read_articles

TRAIN_BEFORE = datetime(2024, 3, 4, tzinfo=UTC)
HAZARD_PREFIX = "HAZARD_"
TONE_LIMIT = 100.0
_L1_RATIO = 0.9

# Maps a dimension ID and score to a feature value. A score of 0 must map to 0.
ScaleFunction = Callable[[Column, Column], Column]


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _log_scale(dim_id: Column, score: Column) -> Column:
    """Apply a clipped, signed log transform so that long articles and outlier scores do not dominate the fit."""
    return F.signum(score) * _clip(F.log1p(F.abs(score)), 12.0)


def _normalise_by_word_count(dim_id: Column, score: Column) -> Column:
    rate = _clip(score / F.col("word_count"), 1.0)
    return F.when(dim_id.startswith(WORD_COUNT_PREFIX), rate).otherwise(
        _log_scale(dim_id, score)
    )


def _split(articles: DataFrame, train_before: datetime) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("published_at") < to_utc(train_before)
    return articles.filter(is_train), articles.filter(~is_train)


def _build_train_test_sets(
    articles: DataFrame, scale_fn: ScaleFunction, train_before: datetime
) -> tuple[DataFrame, DataFrame, int]:
    """Return the train and test sets with ``features`` added, and the number of dimensions seen in training."""
    entries = F.transform(
        score_per_dimension(),
        lambda entry: F.struct(
            entry["dim_id"].alias("term"),
            scale_fn(entry["dim_id"], entry["score"]).alias("weight"),
        ),
    )
    train_dimensions = _split(articles, train_before)[0].select(
        F.explode("scores.dim_id")
    )
    features_df, width = with_sparse_features(
        articles.withColumn("entries", entries).drop("scores"), train_dimensions
    )
    return *_split(features_df, train_before), width


def _label_statistics(train_df: DataFrame, width: int) -> tuple[float, float]:
    """Return the label mean and the noise level used to scale regularisation.

    The noise level estimates the largest covariance with the label that ``width`` uninformative standardised
    features would reach by chance.
    """
    count, mean, stddev = train_df.selectExpr(
        "count(*)", "nvl(avg(label), 0)", "nvl(stddev_pop(label), 0)"
    ).first()
    return mean, stddev * math.sqrt(2 * math.log(width + 1) / max(count, 1))


def predict_tone(
    spark: SparkSession,
    tables: Tables,
    train_before: datetime = TRAIN_BEFORE,
    shrinkage: float = 0.2,
) -> DataFrame:
    """Predict the tone of test-period articles from their scores and word counts using linear regression."""
    eligible_df = (
        read_articles(spark, tables, spread=True)
        .select(
            "record_id",
            "doc_id",
            "published_at",
            "scores",
            "tone.word_count",
            F.col("tone.tone").alias("label"),
        )
        .filter(
            F.col("label").between(-TONE_LIMIT, TONE_LIMIT) & (F.col("word_count") > 0)
        )
        .filter(F.array_size("scores") > 0)
    )
    train_df, test_df, width = _build_train_test_sets(
        eligible_df, _normalise_by_word_count, train_before
    )
    label_mean, noise_level = _label_statistics(train_df, width)
    prediction = F.lit(label_mean)
    if noise_level:
        test_df = (
            LinearRegression(
                regParam=shrinkage * noise_level, elasticNetParam=_L1_RATIO
            )
            .fit(train_df)
            .transform(test_df)
        )
        prediction = _clip(F.col("prediction"), TONE_LIMIT)
    return test_df.select(
        "record_id",
        "doc_id",
        F.col("label").alias("actual_tone"),
        prediction.alias("predicted_tone"),
    )


def tag_hazard_articles(
    spark: SparkSession,
    tables: Tables,
    train_before: datetime = TRAIN_BEFORE,
    shrinkage: float = 0.5,
) -> DataFrame:
    """Predict the probability that test-period articles cover a natural hazard using logistic regression on scores."""
    is_hazard = F.coalesce(
        F.exists("themes_v1", lambda theme: theme.startswith(HAZARD_PREFIX)),
        F.lit(False),
    )
    eligible_df = (
        read_articles(spark, tables, spread=True)
        .filter((F.array_size("themes_v1") > 0) & (F.array_size("scores") > 0))
        .select(
            "record_id",
            "doc_id",
            "published_at",
            "scores",
            is_hazard.cast("double").alias("label"),
        )
    )
    train_df, test_df, width = _build_train_test_sets(
        eligible_df, _log_scale, train_before
    )
    _, noise_level = _label_statistics(train_df, width)
    probability = F.lit(0.5)
    if noise_level:
        classifier = LogisticRegression(
            regParam=shrinkage * noise_level,
            elasticNetParam=_L1_RATIO,
            maxIter=30,
            tol=1e-4,
        )
        test_df = classifier.fit(train_df).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        "record_id",
        "doc_id",
        F.expr("label = 1 AS is_hazard"),
        probability.alias("hazard_score"),
    )
