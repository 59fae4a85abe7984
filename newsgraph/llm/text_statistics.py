"""Language-independent, document-level statistics of text composition, layout and repetition."""

import math

import numpy as np
import pyarrow as pa

from newsgraph.llm.arrays import combine_hashes, run_start_mask
from newsgraph.llm.characters import ALL_KINDS, code_points, classify_characters

_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = (".", "!", "?", '"', "。")


def _count_repeats(hashes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value, excluding the first."""
    return np.bincount(np.cumsum(run_start_mask(np.sort(hashes))))[1:] - 1


def compute_text_statistics(text: str) -> list[float]:
    """Compute size and ratio features, scaled by log and square root to reduce long tails. Empty text yields zeros."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    n_chars, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    repeat_counts = _count_repeats(hashes)
    sizes = [len(words), word_lengths.sum() / n_words, len(words) / n_lines]
    ratios = [
        *(
            np.bincount(
                classify_characters(code_points(text)), minlength=len(ALL_KINDS)
            )
            / n_chars
        ).tolist(),
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        repeat_counts.sum() / n_words,
        repeat_counts.max(initial=0) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        _count_repeats(combine_hashes(hashes[:-1], hashes[1:])).sum() / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_chars,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]
    return [*map(math.log1p, sizes), *map(math.sqrt, ratios)]


NUM_STATISTICS = len(compute_text_statistics(""))


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Build a feature matrix with one row per text and :data:`NUM_STATISTICS` columns."""
    return np.array([compute_text_statistics(text.as_py()) for text in texts]).reshape(
        -1, NUM_STATISTICS
    )
