"""Word shingling of texts, and exact intersection sizes between shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newsgraph.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_MATRIX_COLUMNS = 2048

# A prefix gets one extra shingle per this many of required overlap. At typical thresholds, that nearly doubles it.
SHARED_PER_SPARE = 6


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and a threshold from 1 to 100 percent"
            )

    def least_overlap(self, size):
        """Return the minimum overlap needed to match a set of this size, which is also a matching set's minimum size."""
        return -(-size * self.percent // 100)

    def prefix_length(self, size):
        """Return the prefix length at which matching sets that overlap by two or more share two shingles, in any global order."""
        return np.minimum(size - self.least_overlap(size) + 2, size)

    def spare_length(self, size):
        """Return the prefix extension length. Matching sets share that many more prefix shingles, using either set's value.

        This holds for any extension that grows with the minimum overlap, but no faster.
        """
        return np.maximum(self.least_overlap(size) - 2, 0) // SHARED_PER_SPARE

    def links(self, overlap, first_size, second_size):
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (first_size + second_size - overlap)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text with fewer than ``shingle_size`` words yields a
    single shingle of all its words, and a text without words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat_tokens = tokens.flatten().cast(pa.binary())
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
    )
    encoded = flat_tokens.filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )

    starts = lengths_to_offsets(np.maximum(counts, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes[encoded.indices.to_numpy()]
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = combine_hashes(shingles[:-1], padded[shift:])
    ends = starts[:-1] + np.maximum(counts - shingle_size + 1, counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each set."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the number of shingles in each set."""
    return np.fromiter(map(len, sets), np.int64)


def build_inverted_index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index the shingles that occur in two or more sets, as parallel arrays of sorted shingles and set indices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_run_start = run_start_mask(shingles)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    return (
        shingles[is_shared],
        np.repeat(np.arange(len(sets)), get_set_sizes(sets))[order[is_shared]],
    )


def overlaps(sets: list[np.ndarray], rows: slice, columns: slice) -> np.ndarray:
    """Compute pairwise intersection sizes of ``sets[rows]`` and ``sets[columns]`` by multiplying incidence matrices."""
    shingles, set_indices = build_inverted_index(sets)
    shingle_ids = np.cumsum(run_start_mask(shingles)) - 1
    n_distinct = shingle_ids.max(initial=-1) + 1
    total = np.zeros((len(sets[rows]), len(sets[columns])), np.int64)
    for chunk_start in range(0, n_distinct, _MATRIX_COLUMNS):
        chunk = slice(
            *np.searchsorted(shingle_ids, [chunk_start, chunk_start + _MATRIX_COLUMNS])
        )
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_distinct - chunk_start)), np.float32
        )
        incidence[set_indices[chunk], shingle_ids[chunk] - chunk_start] = 1
        total += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return total
