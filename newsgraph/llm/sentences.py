"""Segmentation of a batch of texts into sentences, words, and hashed character n-grams."""

import numpy as np
import pyarrow as pa

from newsgraph.llm import characters
from newsgraph.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from newsgraph.llm.batches import dictionary_encode_segments

# Subword n-grams let a model generalise across word forms. Both word boundaries count as characters.
_GRAM_LENGTHS = (4, 5, 6)


class Sentences:
    """The sentences in a batch of texts, split at line breaks and at . ! ? not followed by a letter or digit.

    Sentences without words are skipped. ``text_of``, ``starts`` and ``ends`` hold each sentence's text index and its span
    in code points. Words are lower-cased, and n-grams are computed once per distinct word.
    """

    def __init__(self, texts: pa.Array):
        strings = [f"{text}\n" for text in texts.to_pylist()]
        code_points = characters.code_points("".join(strings))
        char_classes = characters.classify_characters(code_points)
        in_word = char_classes <= characters.DIGIT
        word_starts, word_ends = find_true_runs(in_word)
        is_terminator = (char_classes == characters.SENTENCE_END) & ~(
            np.roll(in_word, -1) & (code_points < 128)
        )
        boundaries = np.flatnonzero(
            is_terminator | (char_classes == characters.LINE_BREAK)
        )

        next_boundary = boundaries[np.searchsorted(boundaries, word_starts)]
        is_first_word = run_start_mask(next_boundary)
        text_starts = lengths_to_offsets([len(string) for string in strings])
        self.text_of = (
            np.searchsorted(text_starts, word_starts[is_first_word], "right") - 1
        )
        self.starts = word_starts[is_first_word] - text_starts[self.text_of]
        self.ends = (
            next_boundary[is_first_word]
            + is_terminator[next_boundary[is_first_word]]
            - text_starts[self.text_of]
        )
        self._sentence_of = np.cumsum(is_first_word) - 1

        self._word_of, chars, offsets = dictionary_encode_segments(
            characters.to_lowercase(code_points[in_word]), word_ends - word_starts
        )
        self._words = len(offsets) - 1
        self._grams, self._gram_word = _grams(chars, offsets)

    def gram_counts(
        self, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram and the number of distinct words per text containing it, summed for labels 1 and 0."""
        pairs = np.sort(self.text_of[self._sentence_of] * self._words + self._word_of)
        text_ids, word_ids = np.divmod(
            pairs[run_start_mask(pairs)], max(self._words, 1)
        )
        grams, gram_ids = np.unique(self._grams, return_inverse=True)
        doc_frequencies = (
            np.bincount(word_ids, labels[text_ids] == label, self._words)
            for label in (1, 0)
        )
        return grams, *(
            np.bincount(gram_ids, counts[self._gram_word]).astype(np.int64)
            for counts in doc_frequencies
        )

    def occurrences(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, n-gram index) pairs for occurrences of ``grams``, which must be sorted."""
        gram_ids = np.searchsorted(grams, self._grams)
        in_vocab = np.flatnonzero(gram_ids < len(grams))
        in_vocab = in_vocab[grams[gram_ids[in_vocab]] == self._grams[in_vocab]]
        in_vocab = in_vocab[np.argsort(self._gram_word[in_vocab])]
        counts = np.bincount(self._gram_word[in_vocab], minlength=self._words)
        word_positions = np.flatnonzero(counts[self._word_of])
        word_ids = self._word_of[word_positions]
        matched_ids = gram_ids[in_vocab][
            concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        pairs = np.sort(
            np.repeat(self._sentence_of[word_positions], counts[word_ids]) * len(grams)
            + matched_ids
        )
        return np.divmod(pairs[run_start_mask(pairs)], max(len(grams), 1))


def _grams(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of whole words and their shorter n-grams, with the word index of each hash."""
    word_ids = np.arange(len(offsets) - 1)
    lengths = np.diff(offsets) + 2
    starts = offsets[:-1] + word_ids
    hashes = RollingHash(np.insert(chars, offsets, ord(" ")))
    grams = [hashes.between(starts, starts + lengths)]
    gram_word_ids = [word_ids]
    for length in _GRAM_LENGTHS:
        counts = np.where(lengths > length, lengths - length + 1, 0)
        grams.append(hashes.windows(length)[concat_ranges(starts, counts)])
        gram_word_ids.append(np.repeat(word_ids, counts))
    return np.concatenate(grams).view(np.int64), np.concatenate(gram_word_ids)
