"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a linear model. Each partition
computes partial sums of the normal equations, so all labelled documents are used and only a fixed-size matrix is
collected to the driver. Isotonic regression then maps scores to probabilities. It is fitted to leave-one-out scores,
which ridge regression gives in closed form, so no holdout set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.batches import list_array
from newsgraph.llm.corpus import labelled_texts, sanitize_text
from newsgraph.llm.text_statistics import NUM_STATISTICS, statistics_matrix
from newsgraph.operators.materialise import materialise_as_table

_ROWS_PER_MATMUL = 4096
_ROWS_PER_TASK = 20_000
_CALIBRATION_STEP = 0.005

# Floor the standard deviation so a statistic that is near-constant in training does not make other texts outliers.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised text statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, std: np.ndarray, n_features: int, width: float, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` random features for a Gaussian kernel with bandwidth ``width * std``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(mean), n_features)) / (
            width * std[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to labels centred on ``base_rate``, and the knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.base_rate + self.features(statistics) @ self.weights,
            self.raw_scores,
            self.probabilities,
        )


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statistics = list_array(
            [NUM_STATISTICS] * len(batch), statistics_matrix(batch["text"]).ravel()
        )
        yield pa.record_batch({"statistics": statistics, "label": batch["label"]})


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATMUL):
            chunk = batch.slice(start, _ROWS_PER_MATMUL)
            yield features(
                chunk["statistics"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)
            ), chunk["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` of the features, with ``X.T @ (y - base_rate)`` as an extra last column."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for feature_matrix, labels in _iter_feature_batches(batches, features):
            total += feature_matrix.T @ np.column_stack(
                (feature_matrix, labels - base_rate)
            )
        yield pa.record_batch(
            {
                "row": np.arange(n_features),
                "sums": list_array([n_features + 1] * n_features, total.ravel()),
            }
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        sums = (
            partial_sums["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features + 1)
            .sum(axis=0)
        )
        return pa.table({"row": partial_sums["row"][:1], "sums": [sums]})

    schema = "row bigint, sums array<double>"
    matrix_rows = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.stack(matrix_rows.toArrow().sort_by("row")["sums"].to_numpy())


def _compute_leave_one_out_scores(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    base: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the score each example would get from a model fitted to all the other examples."""
    for feature_matrix, labels in _iter_feature_batches(batches, features):
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        scores = (base + feature_matrix @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})


def fit_isotonic_curve(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ``rates`` by pooling adjacent violators (PAVA). ``scores`` must be ascending."""
    pools = []
    for rate, count in zip(rates, counts, strict=True):
        total, length = rate * count, 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, length = np.add(pools.pop(), (total, count, length))
        pools.append((total, count, length))
    totals, counts, lengths = np.array(pools).T
    return scores, np.repeat(totals / counts, lengths.astype(int)).clip(0, 1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 512,
    kernel_width: float = 8.0,
    l2_penalty: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model to all ``docs`` (``doc_id``, ``text``) labelled 1 (good) or 0 in ``labels[label_col]``.

    Null and conflicting labels are ignored. With only one class, the model always predicts that class; with no labels,
    it predicts 0.5.
    """
    labelled_stats = labelled_texts(docs, labels, label_col).mapInArrow(
        _compute_statistics, "statistics array<double>, label double"
    )
    examples = materialise_as_table(labelled_stats)
    columns = [F.col("statistics")[i] for i in range(NUM_STATISTICS)]
    moments = (F.array(*map(moment, columns)) for moment in (F.avg, F.stddev_pop))
    n_examples, base_rate, mean, std = examples.agg(
        F.count("*"), F.avg("label"), *moments
    ).first()
    if not n_examples:
        features = FourierFeatures.draw(
            np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS), 1, kernel_width, seed
        )
        return QualityModel(
            features, np.zeros(1), 0.5, np.array([0.5]), np.array([0.5])
        )

    features = FourierFeatures.draw(
        np.array(mean), np.maximum(std, _MIN_SPREAD), n_features, kernel_width, seed
    )
    examples = examples.coalesce(1 + n_examples // _ROWS_PER_TASK)
    equations = _compute_normal_equations(examples, features, base_rate)
    # OpenBLAS's LU solver can deadlock in a process that has forked, as this one did to start Spark.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    score_leave_one_out = partial(
        _compute_leave_one_out_scores,
        features=features,
        inverse=inverse,
        weights=weights,
        base=base_rate,
    )
    calibration_bins = (
        examples.mapInArrow(score_leave_one_out, "score double, label double")
        .groupBy(F.floor(F.col("score") / _CALIBRATION_STEP))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    return QualityModel(
        features,
        weights,
        base_rate,
        *fit_isotonic_curve(*np.array(sorted(calibration_bins.collect())).T[1:]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is good, and ``predicted``, 1 if ``score >= threshold`` else 0.

    Only ``text`` is used. It is never truncated, and null is treated as empty. Duplicate rows are preserved, and empty
    input gives empty output. Existing columns with the output names are overwritten.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start : start + _ROWS_PER_MATMUL]
            for start in range(0, len(texts), _ROWS_PER_MATMUL)
        )
        return pa.array(
            np.concatenate([model(statistics_matrix(chunk)) for chunk in chunks])
        )

    scored = docs.withColumn("score", predict_proba(sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, with their columns unchanged."""
    scored = score_quality(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 1").select("row.*")
