"""Toxicity classification by multiple-instance learning: a sentence-level model trained on document-level labels.

Sentence toxicity is a logistic function of character n-gram features, and a document is toxic if any of its sentences
is (noisy-or). Training maximises the likelihood of the document labels, so the model identifies toxic sentences
without sentence-level labels. Weights are non-negative, so benign padding cannot mask an insult, and the bias is
strongly negative, so long benign documents do not accumulate a toxic score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.arrays import run_start_mask
from newsgraph.llm.batches import list_array, split_batches, iter_slices
from newsgraph.llm.corpus import labelled_texts, sanitize_text
from newsgraph.llm.sentences import Sentences
from newsgraph.operators.materialise import materialise

# Additive smoothing for clean-document counts, so an n-gram cannot rank first just by being absent from them.
_CLEAN_PSEUDOCOUNT = 3

# Gives a sentence with no toxic n-grams a base rate of about 1 in 160,000.
_BIAS = -12.0

# Noisy-or gives no training signal for an insult that always co-occurs with others. Each weight therefore has a prior
# centred on a multiple of its n-gram's log toxic-to-clean ratio: weak below the centre, with an L1 penalty above it.
_PRIOR_SCALE = 2.0
_GREATEST_PRIOR = 8.0
_PRIOR_PRECISION = 0.05
_PENALTY = 0.5
_STEPS, _STEP_SIZE = 400, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``grams`` and their ``weights``. A sentence's logit is a fixed bias plus the weights of its n-grams."""

    grams: np.ndarray
    weights: np.ndarray


def _sample_training_data(
    examples: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts in ascending hash order, up to ``max_texts`` and ``max_bytes``.

    Texts are deduplicated by MinHash, since near-duplicates of a toxic text would make all of its words look toxic.
    """
    keyed = examples.withColumn("key", F.xxhash64("text", "label")).filter(
        F.octet_length("text") <= max_bytes
    )
    candidates = (
        keyed.select("key", F.octet_length("text"))
        .distinct()
        .orderBy("key")
        .limit(max_texts)
        .collect()
    )
    keys, sizes = np.array(candidates, np.int64).reshape(-1, 2).T
    max_key = keys[np.cumsum(sizes) <= max_bytes].max(initial=np.iinfo(np.int64).min)
    sample = keyed.filter(F.col("key") <= int(max_key)).withColumn(
        "words", F.split("text", " ")
    )
    min_hash = F.expr(
        "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"
    )
    first = F.min(F.struct("key", "text")).alias("first")
    return materialise(
        sample.groupBy("label", min_hash).agg(first).select("label", "first.*")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        counts = Sentences(batch["text"]).gram_counts(batch["label"].to_numpy())
        yield pa.record_batch(list(counts), names=["gram", "toxic", "clean"])


def _select_toxic_ngrams(
    sample: DataFrame, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``top_k`` n-grams by toxic-to-clean ratio, sorted by n-gram, and their prior centres."""
    totals = (
        sample.mapInArrow(_count_ngrams, "gram bigint, toxic bigint, clean bigint")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1")
    )
    toxic_ratio = F.col("toxic") / (F.col("clean") + _CLEAN_PSEUDOCOUNT)
    selected = (
        totals.withColumn("leaning", toxic_ratio)
        .orderBy(F.desc("leaning"), "gram")
        .limit(top_k)
    )
    selected = selected.toArrow().sort_by("gram")
    return selected["gram"].to_numpy(), (
        _PRIOR_SCALE * np.log(selected["leaning"].to_numpy())
    ).clip(0, _GREATEST_PRIOR)


def _make_bags(
    batches: Iterator[pa.RecordBatch], grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Convert each document to a bag: its sentence count and its (sentence, n-gram) pairs."""
    for batch in split_batches(batches, "text"):
        sentences = Sentences(batch["text"])
        sentence_idx, gram_idx = sentences.occurrences(grams)
        counts = np.bincount(sentences.text_of[sentence_idx], minlength=len(batch))
        yield (
            batch.select(["key", "label"])
            .append_column("size", np.bincount(sentences.text_of, minlength=len(batch)))
            .append_column("sentences", list_array(counts, sentence_idx))
            .append_column("grams", list_array(counts, gram_idx))
        )


def _fit_weights(bags: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit maximum a posteriori weights to the bag labels using projected Adam on the noisy-or log loss.

    A sentence's *hazard* is -log(1 - p), so a document is clean with probability exp(-sum of hazards). Sentences
    with none of the selected n-grams all have the same hazard, so only their count is needed.
    """
    is_toxic = bags["label"].to_numpy() == 1
    n_bags = len(bags)
    sentences, grams = (bags[name].combine_chunks() for name in ("sentences", "grams"))
    pair_to_bag = sentences.value_parent_indices().to_numpy()
    pair_to_gram = grams.flatten().to_numpy()
    is_sentence_start = run_start_mask(pair_to_bag) | run_start_mask(
        sentences.flatten().to_numpy()
    )
    pair_to_sentence = np.cumsum(is_sentence_start) - 1
    bag_idx = pair_to_bag[is_sentence_start]
    baseline_hazards = (
        bags["size"].to_numpy() - np.bincount(bag_idx, minlength=n_bags)
    ) * np.logaddexp(0, _BIAS)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        hazards = np.logaddexp(
            0, _BIAS + np.bincount(pair_to_sentence, weights[pair_to_gram])
        )
        totals = np.bincount(bag_idx, hazards, n_bags) + baseline_hazards
        grad_totals = np.where(is_toxic, -1 / np.expm1(totals.clip(1e-12, 50)), 1)
        grad_logits = grad_totals[bag_idx] * -np.expm1(-hazards)
        grad_prior = _PRIOR_PRECISION * (weights - priors) + _PENALTY * (
            weights >= priors
        )
        return (
            np.bincount(pair_to_gram, grad_logits[pair_to_sentence], len(priors))
            + grad_prior
        )

    weights, momentum, second_moment = priors, 0, 0
    for step in range(_STEPS):
        grad = compute_gradient(weights)
        momentum = 0.9 * momentum + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        weights = (
            weights
            - _STEP_SIZE * (1 - step / _STEPS) * momentum / (np.sqrt(second_moment) + 1)
        ).clip(min=0)
    return weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_texts: int = 20_000,
    max_bytes: int = 48 * 1024 * 1024,
    n_grams: int = 2000,
) -> ToxicityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) using the ``label`` column of ``labels`` (1 toxic, 0 clean).

    Training uses a sample of at most ``max_texts`` distinct, untruncated texts totalling at most ``max_bytes``. The
    candidate features are the ``n_grams`` n-grams with the highest toxic-to-clean ratio. Null and conflicting labels
    are ignored. If there are no toxic examples, the model has no n-grams.
    """
    sample = _sample_training_data(
        labelled_texts(docs, labels, label), max_texts, max_bytes
    )
    grams, priors = _select_toxic_ngrams(sample, n_grams)
    schema = "key bigint, label double, size bigint, sentences array<bigint>, grams array<bigint>"
    bags = (
        sample.mapInArrow(partial(_make_bags, grams=grams), schema)
        .toArrow()
        .sort_by("key")
    )
    weights = _fit_weights(bags, priors)
    return ToxicityModel(grams[weights > 0], weights[weights > 0])


def _score_texts(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    sentences = Sentences(texts)
    text_idx, (sentence_idx, gram_idx) = sentences.text_of, sentences.occurrences(
        model.grams
    )
    weight_sums = np.bincount(sentence_idx, model.weights[gram_idx], len(text_idx))
    hazards = np.logaddexp(0, _BIAS + weight_sums)
    scores = -np.expm1(-np.bincount(text_idx, hazards, len(texts)))
    probs = -np.expm1(-hazards)

    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, text_idx, probs)
    flagged = (
        (weight_sums > 0)
        & (scores[text_idx] >= threshold)
        & (probs >= np.minimum(max_probs[text_idx] / 2, threshold))
    )
    spans = [
        sentences.starts[flagged].astype(np.int32),
        sentences.ends[flagged].astype(np.int32),
        probs[flagged],
    ]
    counts = np.bincount(text_idx[flagged], minlength=len(texts))
    offending = list_array(
        counts, pa.StructArray.from_arrays(spans, ["start", "end", "score"])
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores + 0.0), offending], ["score", "offending"]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic), ``predicted`` and ``offending`` columns.

    ``predicted`` is 1 when ``score >= threshold``. For those rows, ``offending`` lists the span (in code points, end
    exclusive) and score of each sentence that reaches either the threshold or half the text's highest sentence score.
    Scores depend only on ``text``; null text or text without words scores 0. Texts are never truncated, duplicate rows
    are preserved, and empty input returns no rows. Existing columns with the output names are overwritten.
    """

    @F.arrow_udf(
        "score double, offending array<struct<start int, end int, score double>>"
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_texts(texts[rows], model, threshold) for rows in iter_slices(texts)]
        )

    result = score_batch(sanitize_text())
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "offending": result["offending"],
        }
    )
