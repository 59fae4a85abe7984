"""Arrow rebatching helpers that keep task memory independent of input size and session configuration."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from newsgraph.llm.arrays import lengths_to_offsets, run_start_mask

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to :data:`SLICE_BYTES`, unless a byte limit is already configured.

    At the default size, the JVM and Python buffers use hundreds of megabytes of off-heap executor memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_segments(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode consecutive segments, returning their indices and the dictionary's symbols and offsets."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * symbols.itemsize),
        pa.py_buffer(symbols),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).dictionary_encode()
    data, offsets = to_byte_buffer(encoded.dictionary)
    return (
        encoded.indices.to_numpy(),
        data.view(symbols.dtype),
        offsets // symbols.itemsize,
    )


def list_array(lengths, values) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each. A single value is never split, even if it is larger."""
    end_offsets = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    total = end_offsets.max(initial=0) + 1
    slice_starts = np.flatnonzero(
        run_start_mask(end_offsets * round(total / target_bytes) // total)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about :data:`SLICE_BYTES` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column``, keeping rows with the same key in one batch.

    The input must be sorted by ``key``.
    """
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch[column], target_bytes):
            chunk = batch[row_slice]
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
