"""Suffix sorting of one shard of repetitive text by prefix-free parsing (Boucher et al., 2019).

A window whose rolling hash is below a threshold is a *trigger*, and a *phrase* runs from one trigger through the next.
Phrase suffixes longer than a trigger are prefix-free: none is a proper prefix of another. Text suffixes can therefore
be ordered by their phrase suffixes in the *dictionary* of distinct phrases, with ties broken by the rest of the
*parse*. Only the dictionary and the parse are suffix-sorted, and repetition makes both far shorter than the text.
"""

import numpy as np

from newsgraph.llm.arrays import RollingHash, concat_ranges, run_start_mask
from newsgraph.llm.batches import dictionary_encode_segments

TRIGGER_BYTES = 4
MEAN_PHRASE_BYTES = 16


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
    """Rank the suffixes ``symbols[i:ends[i]]`` by prefix doubling.

    Symbols must be positive. Ranks start at 1, and equal suffixes share a rank.
    """
    size = len(symbols)
    tied = positions = np.arange(size)
    lengths = ends - positions
    bits = int(symbols.max()).bit_length()
    prefix_len = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:]
    padding_bits = np.maximum(prefix_len - lengths, 0) * bits
    keys = keys >> padding_bits << padding_bits

    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] = np.repeat(positions[group_starts] + 1, group_sizes)
        is_unresolved = np.repeat(
            (group_sizes > 1) & (lengths[tied[group_starts]] >= prefix_len), group_sizes
        )
        tied = tied[is_unresolved]
        positions = positions[is_unresolved]
        keys = (
            ranks[tied] * (size + 1)
            + ranks[np.where(lengths[tied] > prefix_len, tied + prefix_len, size)]
        )
        prefix_len *= 2
    return ranks[:size]


def sort_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the positions in ``starts`` by the lexicographic order of their suffixes in the byte array ``text``."""
    is_trigger = RollingHash(text).windows(TRIGGER_BYTES) < np.uint64(
        2**64 // MEAN_PHRASE_BYTES
    )
    phrase_starts = np.concatenate(([0], 1 + np.flatnonzero(is_trigger[1:])))
    strides = np.diff(phrase_starts, append=len(text))

    # Terminate the text with a sentinel trigger whose symbol sorts before every byte.
    symbols = np.concatenate((text + np.int16(2), np.ones(TRIGGER_BYTES, np.int16)))
    lengths = strides + TRIGGER_BYTES
    parse, dictionary, offsets = dictionary_encode_segments(
        symbols[concat_ranges(phrase_starts, lengths)], lengths
    )
    entry_offsets = offsets[parse]
    dictionary_ranks = suffix_ranks(
        dictionary, np.repeat(offsets[1:], np.diff(offsets))
    )
    parse_ranks = np.append(
        suffix_ranks(dictionary_ranks[entry_offsets], len(parse)), 0
    )

    phrase_indices = np.repeat(np.arange(len(parse)), strides)[starts]
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[phrase_indices] + starts - phrase_starts[phrase_indices]
    ]
    return starts[
        np.argsort(
            phrase_suffix_ranks * len(parse_ranks) + parse_ranks[phrase_indices + 1]
        )
    ]
