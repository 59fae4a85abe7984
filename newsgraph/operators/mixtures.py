"""Latent Dirichlet allocation (LDA) by variational Bayes, with inference vectorised across rows.

Each pass is one Spark job: tasks infer their rows' topic mixtures from the broadcast model, and the expected counts
are summed by slot (feature index). Only the slots x topics model matrix is collected to the driver.

For a given seed and partitioning, the topic distributions match ``pyspark.ml.clustering.LDA`` with
``subsamplingRate=1``, ``learningOffset=1`` and ``learningDecay=0.01``. Spark's implementation runs inference row by
row, which is several times slower.
"""

import struct
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from newsgraph.settings import with_defaults

_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.01
# Convergence threshold for a mixture's mean absolute change per topic between iterations.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# Spark's fitted models use this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1421925485
# A block is read on every iteration, so keep it small enough to fit in the CPU cache.
_BLOCK_VALUES = 1 << 18
# Use large batches: every batch, however small, spends hundreds of iterations on its slowest-converging rows.
_LARGE_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50000"}
_DIGAMMA_SERIES = (
    8191 / 98304,
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)

# Pickle this module into task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _evaluate_polynomial(
    coefficients: Sequence[float], values: np.ndarray
) -> np.ndarray:
    """Evaluate a polynomial by Horner's method, without temporary arrays.

    Coefficients run from the highest degree down to degree one; there is no constant term.
    """
    result = values * coefficients[0]
    for coefficient in coefficients[1:]:
        result += coefficient
        result *= values
    return result


def _digamma_parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose digamma as ``log(shifted) + remainder``, using eight recurrence steps and the asymptotic series."""
    shifted = values + 7.5
    endpoint_product = values * (values + 7)
    remainder = _evaluate_polynomial(_DIGAMMA_SERIES, 1 / np.square(shifted))
    # The sum of 1 / (value + step) over the eight steps, as a single fraction.
    remainder -= (
        (values + 3.5)
        * (_evaluate_polynomial((8, 168, 1008), endpoint_product) + 1440)
        / _evaluate_polynomial((1, 28, 252, 720), endpoint_product)
    )
    # Reproduce the error in Spark's digamma (at most 3e-9). Training amplifies it, so it is needed to match Spark.
    inverse_square = 1 / np.square(np.maximum(values, values + np.ceil(49 - values)))
    remainder += inverse_square * _evaluate_polynomial(
        (1 / 126, -1 / 60), inverse_square
    )
    return shifted, remainder


def _trigamma(values: np.ndarray) -> np.ndarray:
    """Compute trigamma using 100 recurrence steps and the asymptotic series."""
    series = np.polyval([-1 / 30, 0, 1 / 6, 1 / 2, 1, 0], 1 / (values + 100))
    return series + (1 / np.add.outer(values, np.arange(100)) ** 2).sum(axis=-1)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(alpha), with each distribution along the first axis."""
    shifted, remainder = _digamma_parts(
        np.concatenate([alpha, alpha.sum(axis=0, keepdims=True)])
    )
    digamma = np.log(shifted) + remainder
    return digamma[:-1] - digamma[-1]


def _topic_term_likelihoods(topic_counts: np.ndarray) -> np.ndarray:
    """Compute the likelihood of each slot under each topic."""
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(topic_counts.T)).T)


def _iter_padded_blocks(
    vectors: pa.StructArray, topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield non-empty vectors, longest first, in size-limited blocks of (row indices, slots, zero-padded counts).

    Rows lie along the last axis, here and in all arrays derived from a block, to keep NumPy's inner loops long.
    """
    slots, counts = (
        vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    lengths = vectors.field("indices").value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        positions = np.arange(lengths[pending[0]])[:, None]
        candidates = pending[: max(1, _BLOCK_VALUES // (len(positions) * topics))]
        padding = np.cumsum(len(positions) - lengths[candidates]) * topics
        rows, pending = np.split(
            pending, [np.count_nonzero(padding <= _BLOCK_VALUES // 8)]
        )
        has_value = positions < lengths[rows]
        flat_indices = offsets[rows] + positions * has_value
        yield rows, slots[flat_indices], counts[flat_indices] * has_value


def _ratios(
    weights: np.ndarray,
    block: np.ndarray,
    counts: np.ndarray,
    scale: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Divide each count by its slot's likelihood under the row's topic ``weights`` (premultiplied by ``scale``)."""
    return counts / (np.einsum("tsr,tr->sr", block, weights) + 1e-100 * scale)


def _advance(
    block: np.ndarray, counts: np.ndarray, prior: np.ndarray, mixtures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until at least 75% of a block's rows converge; return the mixtures and the indices of remaining rows."""
    num_rows = counts.shape[1]
    result = np.empty_like(mixtures)
    rows, is_active = np.arange(num_rows), np.ones(num_rows, dtype=bool)
    while len(rows) > num_rows // 4:
        # A factor common to a row's weights cancels in the update, so skip the logarithm and the normalisation.
        shifted, remainder = _digamma_parts(
            np.concatenate([mixtures, mixtures.sum(axis=0, keepdims=True)])
        )
        shifted *= np.exp(remainder, out=remainder)
        previous = mixtures
        weights = shifted[:-1]
        scale = shifted[-1]
        mixtures = (
            weights
            * np.einsum("tsr,sr->tr", block, _ratios(weights, block, counts, scale))
            + prior[:, None]
        )
        exceeds_tolerance = np.abs(mixtures - previous).mean(axis=0) > _TOLERANCE
        newly_converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        result[:, rows[newly_converged]] = mixtures[:, newly_converged]
        is_active &= exceeds_tolerance
        # Dropping rows copies the block, so wait until enough have converged to justify the cost.
        if np.count_nonzero(is_active) < 0.8 * len(rows):
            arrays = rows, mixtures, block, counts, is_active
            rows, mixtures, block, counts, is_active = [
                array.compress(is_active, axis=-1) for array in arrays
            ]
    result[:, rows] = mixtures
    return result, rows


def _infer_topic_mixtures(
    vectors: pa.StructArray,
    likelihoods: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Infer the Dirichlet parameters of each row's topic mixture.

    Each result is recorded when its row converges, independently of the rest of the block. A few rows need many times
    the usual number of iterations, so these are regrouped across blocks and processed together.
    """
    mixtures = np.tile(start[:, None], len(vectors))
    pending = np.arange(len(vectors))
    while len(pending):
        is_active = np.zeros(len(pending), dtype=bool)
        for indices, slots, counts in _iter_padded_blocks(
            vectors.take(pending), len(start)
        ):
            rows = pending[indices]
            block = likelihoods.take(slots, axis=1)
            mixtures[:, rows], remaining = _advance(
                block, counts, prior, mixtures.take(rows, axis=1)
            )
            is_active[indices[remaining]] = True
        pending = pending[is_active]
    return mixtures


def _random_initial_values(
    spark: SparkSession, seeds: Iterable[int], count: int
) -> np.ndarray:
    """Draw ``count`` gamma-distributed values near 1 for each seed, matching Spark's LDA initialisation."""
    jvm, values = spark._jvm, []
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    distributions = jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    # Pass each seed as two 32-bit halves: a small seed would reach the JVM as an int and produce a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    for seed in seeds:
        seed_halves[0], seed_halves[1] = struct.unpack(">ii", struct.pack(">q", seed))
        samples = gamma(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_halves)),
        ).sample(count)
        values.append(np.fromstring(samples.mkString(" "), sep=" "))
    return np.array(values)


def _sufficient_statistics(
    sample_df: DataFrame,
    likelihoods: np.ndarray,
    prior: np.ndarray,
    initial_mixtures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the expected topic-slot counts, expected log topic shares and row count, summed over non-empty rows."""
    topics, num_slots = likelihoods.shape
    columns = [f"topic_{topic_no}" for topic_no in range(topics)]
    # Aggregate the log shares and the row count in two extra slots.
    log_shares_slot = num_slots
    row_count_slot = num_slots + 1
    shape = (topics, num_slots + 2)
    likelihoods_bc = sample_df.sparkSession.sparkContext.broadcast(likelihoods)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        start = initial_mixtures[TaskContext.get().partitionId()]
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["row_no"], return_index=True, return_counts=True
            )
            vectors = batch["vector"].take(first_indices)
            mixtures = _infer_topic_mixtures(
                vectors, likelihoods_bc.value, prior, start
            )
            for rows, slots, counts in _iter_padded_blocks(vectors, topics):
                log_shares = _dirichlet_expectation(mixtures.take(rows, axis=1))
                weights = np.exp(log_shares)
                ratios = (
                    _ratios(weights, likelihoods_bc.value.take(slots, axis=1), counts)
                    * sample_counts[rows]
                )
                for topic_sums, topic_weights in zip(sums, weights, strict=True):
                    np.add.at(
                        topic_sums, slots.ravel(), (ratios * topic_weights).ravel()
                    )
                sums[:, log_shares_slot] += (log_shares * sample_counts[rows]).sum(
                    axis=1
                )
                sums[:, row_count_slot] += sample_counts[rows].sum()
        nonzero_slots = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_slots, *sums[:, nonzero_slots]], names=["slot", *columns]
        )

    schema = ", ".join(["slot long", *(f"{column} double" for column in columns)])
    with with_defaults(sample_df.sparkSession, _LARGE_ARROW_BATCH_CONF):
        slot_sums = (
            sample_df.mapInArrow(aggregate_partition, schema)
            .groupBy("slot")
            .sum(*columns)
            .toArrow()
        )
    likelihoods_bc.destroy()
    totals = np.zeros(shape)
    totals[:, slot_sums["slot"].to_numpy()] = [
        column.to_numpy() for column in slot_sums.columns[1:]
    ]
    return (
        totals[:, :num_slots] * likelihoods,
        totals[:, log_shares_slot],
        totals[0, row_count_slot],
    )


def _update_prior(
    prior: np.ndarray, mean_log_shares: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a Newton step towards the mean log shares, keeping the current prior unless all values stay positive."""
    gradient = mean_log_shares - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    shift = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated = prior + learning_rate * (gradient - shift) / curvature
    return updated if (updated > 0).all() else prior


def _fit_lda(
    vectors: DataFrame, topics: int, slots: int, passes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the topic-slot likelihoods and the document-topic prior."""
    spark = vectors.sparkSession
    num_partitions = vectors.rdd.getNumPartitions()
    next_seed = spark._jvm.java.util.Random(seed).nextLong
    topic_counts = _random_initial_values(spark, [next_seed()], topics * slots).reshape(
        topics, slots
    )
    prior = np.full(topics, 1 / topics)
    num_updates = 0
    for _ in range(passes):
        sample_df = vectors.sample(withReplacement=True, fraction=1.0, seed=next_seed())
        if sample_df.isEmpty():
            continue
        num_updates = num_updates + 1
        base_seed = next_seed()
        initial_mixtures = _random_initial_values(
            spark, range(base_seed, base_seed + num_partitions), topics
        )
        expected_counts, log_share_sums, num_rows = _sufficient_statistics(
            sample_df, _topic_term_likelihoods(topic_counts), prior, initial_mixtures
        )
        if num_rows:
            learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
            topic_counts = (1 - learning_rate) * topic_counts + learning_rate * (
                expected_counts + 1 / topics
            )
            prior = _update_prior(prior, log_share_sums / num_rows, learning_rate)
    return _topic_term_likelihoods(topic_counts), prior


def fit_topic_distribution(
    corpus: DataFrame, features: str, topics: int, slots: int, passes: int, seed: int
) -> Column:
    """Fit LDA on a materialised ``corpus`` and return a column expression for each row's topic distribution.

    The ``features`` column holds sparse count vectors of size ``slots``; empty vectors yield null. As in Spark's LDA,
    each pass reads all rows and applies Poisson bootstrap weights with a mean of 1.
    """
    if topics < 2 or passes < 0:
        raise ValueError(f"cannot learn {topics} topics in {passes} passes")
    spark = corpus.sparkSession
    vector = F.unwrap_udt(features)
    vectors = corpus.select(
        F.monotonically_increasing_id().alias("row_no"), vector.alias("vector")
    )
    likelihoods, prior = _fit_lda(vectors, topics, slots, passes, seed)
    likelihoods_bc, (start,) = spark.sparkContext.broadcast(
        likelihoods
    ), _random_initial_values(spark, [_INFERENCE_SEED], topics)

    @F.arrow_udf(ArrayType(DoubleType(), containsNull=False))
    def infer_topic_shares(batch: pa.Array) -> pa.Array:
        mixtures = _infer_topic_mixtures(batch, likelihoods_bc.value, prior, start)
        shares = (mixtures / mixtures.sum(axis=0)).T
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * topics
        is_empty = pc.equal(batch.field("indices").value_lengths(), 0)
        return pa.ListArray.from_arrays(offsets, shares.ravel(), mask=is_empty)

    return infer_topic_shares(vector)
