"""Minimizer-based partitioning of suffixes, so that suffixes starting with the same bytes go to the same shard.

The *window* of a suffix is its first ``length`` bytes. The *anchor* of a window is its minimizer: the minimum rolling
hash over its substrings of a quarter of that length, so identical windows have the same anchor. A *stretch* (super-k-mer)
is a run of consecutive windows with the same anchor, about 39 of them for 100-byte windows. Wider anchors are more
selective and produce shorter stretches.
"""

from typing import NamedTuple

import numpy as np

from newsgraph.llm.arrays import (
    RollingHash,
    concat_ranges,
    run_start_mask,
    sliding_minimum,
)

# Hashing this many windows at a time keeps the arrays in the CPU cache, regardless of text length.
_CHUNK_SIZE = 1 << 15


class Stretches(NamedTuple):
    """Stretches as parallel arrays. ``periodic`` flags those whose anchor recurs within the run, so they may self-repeat."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def anchor_widths(length: int) -> list[int]:
    """Return the default anchor width, followed by increasing widths up to the window length."""
    widths = [max(length // 4, 1)]
    while widths[-1] < length:
        widths.append(length - (length - widths[-1]) // 5)
    return widths


def _find_anchor_changes(
    data: np.ndarray, chunk_start: int, length: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets in one chunk where the anchor changes, with each new anchor's position and hash."""
    hashes = RollingHash(
        data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1]
    ).windows(width)
    position_mask = np.uint64((1 << (_CHUNK_SIZE + length).bit_length()) - 1)
    minimizers = sliding_minimum(
        hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
        length - width + 1,
    )
    changes = np.flatnonzero(run_start_mask(minimizers))
    positions = (minimizers[changes] & position_mask).astype(np.int64)
    return (
        chunk_start + changes,
        chunk_start + positions,
        hashes[positions].view(np.int64),
    )


def find_stretches(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int | None = None
) -> Stretches:
    """Partition the windows of the texts at ``offsets`` in ``data`` into stretches of at most ``length`` windows."""
    width = width or anchor_widths(length)[0]
    chunks = [
        _find_anchor_changes(data, start, length, width)
        for start in range(0, max(len(data) - length + 1, 1), _CHUNK_SIZE)
    ]
    changes, positions, anchors = map(np.concatenate, zip(*chunks, strict=True))
    run_starts = np.flatnonzero(run_start_mask(anchors))
    is_periodic = (
        positions[run_starts]
        != positions[run_starts + np.diff(run_starts, append=len(positions)) - 1]
    )

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate((changes[run_starts], offsets, window_ends)))
    starts, windows = boundaries[:-1], np.diff(boundaries)
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1

    n_parts = np.where(starts < window_ends[rows], -(-windows // length), 0)
    part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * length
    rows, starts, windows = (
        np.repeat(values, n_parts) for values in (rows, starts, windows)
    )
    run_ids = np.searchsorted(changes[run_starts], starts, "right") - 1
    windows = np.minimum(windows - part_offsets, length)
    return Stretches(
        rows,
        starts + part_offsets - offsets[rows],
        windows,
        anchors[run_starts][run_ids],
        is_periodic[run_ids],
    )
