"""Exact substring deduplication using a sharded suffix array of the corpus.

1. Assign each suffix to a shard by its anchor (:mod:`newsgraph.llm.stretches`). A suffix with a unique anchor cannot
   start a repeat, so most of the corpus is never sorted.
2. Shuffle the text of the remaining stretches to the shards. That text is highly repetitive, so each shard sorts
   its suffixes by prefix-free parsing (:mod:`newsgraph.llm.prefix_free`).
3. Identical windows are now adjacent. Keep the first occurrence in the corpus and remove the rest.

An anchor with too many stretches for one shard is skewed, and is flagged as ``crowded``. Its stretches are deduplicated
by partial aggregation, then split by progressively wider anchors until no anchor is skewed.

Each step is materialised before the next begins, so only one step's shuffle files are on disk at a time.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.arrays import concat_ranges, run_start_mask, find_true_runs
from newsgraph.llm.batches import (
    to_byte_buffer,
    list_array,
    split_batches,
    rebatch_by_key,
)
from newsgraph.llm.corpus import ROW_KEY_COLUMNS, row_key
from newsgraph.llm.prefix_free import sort_suffixes
from newsgraph.llm.recurring import (
    with_deterministic_order,
    filter_recurring_keys,
    sightings,
)
from newsgraph.llm.stretches import anchor_widths, find_stretches
from newsgraph.operators.materialise import materialise_as_table, materialise_with_stats
from newsgraph.operators.skew import join_lookup
from newsgraph.settings import shuffle_partitions
from newsgraph.sources.filesystem import OwnFolder, scratch_folder

_SHARD_BYTES = 256 * 1024
_POSITION_COLUMNS = [*ROW_KEY_COLUMNS, "start"]
_STRETCH_SCHEMA = "ordinal bigint, variant bigint, start int, windows int"
_EXCERPT_SCHEMA = f"{_STRETCH_SCHEMA}, anchor bigint, bytes binary"

# Overlapping stretches store each byte three or four times, so this many passes keeps each one smaller than the text.
_SORT_PASSES = 4


def _list_stretches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        stretches = find_stretches(*to_byte_buffer(batch["bytes"]), length)
        columns = {name: batch[name].take(stretches.row) for name in ROW_KEY_COLUMNS}
        columns |= {
            "start": stretches.start.astype(np.int32),
            "windows": stretches.windows.astype(np.int32),
        }
        yield pa.record_batch(
            columns
            | {
                "anchor": stretches.anchor,
                "sighting": sightings(stretches.anchor, stretches.periodic),
            }
        )


def _build_excerpt_columns(
    batch: pa.RecordBatch, rows: np.ndarray, stretches: list[np.ndarray], length: int
) -> dict:
    """Build the columns for stretches (start, windows, anchor) in ``rows``, including the bytes their windows cover."""
    start, windows, anchor = stretches
    data, offsets = to_byte_buffer(batch["bytes"])
    begins = offsets[rows] + start
    ends = begins + windows + length - 1
    text = data.tobytes()
    excerpts = pa.array(
        [text[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
        pa.binary(),
    )
    columns = {name: batch[name].take(rows) for name in ROW_KEY_COLUMNS} | {
        "start": start.astype(np.int32)
    }
    return columns | {
        "windows": windows.astype(np.int32),
        "anchor": anchor,
        "bytes": excerpts,
    }


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document's ``stretches`` into one row per stretch, with its bytes."""
    for batch in split_batches(batches, "bytes"):
        rows = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
        )
        *stretch_fields, is_skewed = batch["stretches"].flatten().flatten()
        columns = _build_excerpt_columns(
            batch, rows, [field.to_numpy() for field in stretch_fields], length
        )
        yield pa.record_batch(columns | {"crowded": is_skewed})


def _split_stretches(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split stretches into shorter ones that cover the same windows, using anchors of ``width`` bytes."""
    for batch in split_batches(batches, "bytes"):
        stretches = find_stretches(*to_byte_buffer(batch["bytes"]), length, width)
        columns = _build_excerpt_columns(
            batch,
            stretches.row,
            [stretches.start, stretches.windows, stretches.anchor],
            length,
        )
        columns["start"] += batch["start"].to_numpy()[stretches.row]
        yield pa.record_batch(columns)


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that do not duplicate an earlier window."""
    for shard in rebatch_by_key(batches, "anchor", "bytes", _SHARD_BYTES):
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        # Deduplicate the stretches: only the earliest copy can contain a first occurrence.
        shard = shard.take(
            np.unique(shard["bytes"].dictionary_encode().indices, return_index=True)[1]
        )
        text, offsets = to_byte_buffer(shard["bytes"])
        suffixes = sort_suffixes(
            text, concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        )
        windows = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
        is_first = np.zeros(len(text), bool)
        is_first[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(run_start_mask(windows[suffixes]))
            )
        ] = True

        begins, ends = find_true_runs(is_first)
        rows = np.searchsorted(offsets, begins, "right") - 1
        start = shard["start"].to_numpy()[rows] + begins - offsets[rows]
        columns = {name: shard[name].take(rows) for name in ROW_KEY_COLUMNS}
        yield pa.record_batch(
            columns
            | {
                "start": start.astype(np.int32),
                "windows": (ends - begins).astype(np.int32),
            }
        )


def _flag_skewed_anchors(
    stretches: DataFrame, crowd: int, scratch: OwnFolder
) -> DataFrame:
    """Materialise the stretches and add a ``crowded`` flag for anchors with more than ``crowd`` stretches."""
    materialise = partial(materialise_as_table, under=scratch)
    materialised = materialise(stretches)
    skewed_anchors = materialise_with_stats(
        materialised.groupBy("anchor").count().filter(F.col("count") > crowd),
        materialise,
    )
    with_counts = join_lookup(materialised, skewed_anchors, ["anchor"], "left")
    return with_counts.withColumn("crowded", F.col("count").isNotNull()).drop("count")


def _find_recurring_stretches(
    docs: DataFrame, content: Column, length: int, crowd: int, scratch: OwnFolder
) -> DataFrame:
    """Return the stretches whose anchor recurs, with their bytes. They are written in order so overlaps compress well."""
    schema = f"{_STRETCH_SCHEMA}, anchor bigint, sighting tinyint"
    stretches = with_deterministic_order(docs, content).mapInArrow(
        partial(_list_stretches, length=length), schema
    )
    with scratch_folder(docs.sparkSession) as folder:
        candidates = _flag_skewed_anchors(
            filter_recurring_keys(stretches, "anchor", ROW_KEY_COLUMNS).drop(
                "frequency"
            ),
            crowd,
            folder,
        )
        sorted_stretches = F.sort_array(
            F.collect_set(F.struct("start", "windows", "anchor", "crowded"))
        )
        by_document = candidates.groupBy(*ROW_KEY_COLUMNS).agg(
            sorted_stretches.alias("stretches")
        )
        joined = docs.select(*row_key(), content).join(
            by_document.hint("merge"), ROW_KEY_COLUMNS
        )
        excerpts = joined.mapInArrow(
            partial(_extract_excerpts, length=length),
            f"{_EXCERPT_SCHEMA}, crowded boolean",
        )
        return materialise_as_table(excerpts, under=scratch)


def _deduplicate_stretches(stretches: DataFrame) -> DataFrame:
    dedup_keys = ["anchor", "bytes", "windows"]
    return (
        stretches.groupBy(dedup_keys)
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
        .select("place.*", *dedup_keys)
    )


def _resolve_anchor_skew(
    stretches: DataFrame, length: int, crowd: int, scratch: OwnFolder
) -> DataFrame:
    """Deduplicate and split stretches until every anchor fits in a shard, keeping each window's first occurrence."""
    balanced = stretches.filter("NOT crowded")
    skewed = stretches.filter("crowded")
    for width in anchor_widths(length)[1:]:
        if skewed.isEmpty():
            return balanced.drop("crowded")
        split = _deduplicate_stretches(skewed).mapInArrow(
            partial(_split_stretches, length=length, width=width), _EXCERPT_SCHEMA
        )
        flagged = _flag_skewed_anchors(split, crowd, scratch)
        balanced = balanced.unionByName(flagged.filter("NOT crowded"))
        skewed = flagged.filter("crowded")
    # Anchors now span a whole window, so any remaining skew comes from exact duplicates.
    return balanced.drop("crowded").unionByName(
        materialise_as_table(_deduplicate_stretches(skewed), under=scratch)
    )


def _find_first_occurrence_runs(
    stretches: DataFrame, length: int, scratch: OwnFolder
) -> DataFrame:
    """Sort the shards in sequential passes to find the runs of windows that do not duplicate an earlier window."""
    pass_results = []
    for pass_index in range(_SORT_PASSES):
        first_occurrences = (
            stretches.filter(F.pmod(F.xxhash64("anchor"), _SORT_PASSES) == pass_index)
            .drop("windows")
            .repartition(shuffle_partitions(stretches.sparkSession), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_first_occurrences, length=length), _STRETCH_SCHEMA
            )
        )
        pass_results.append(materialise_as_table(first_occurrences, under=scratch))
    return reduce(DataFrame.unionByName, pass_results)


def _group_runs_by_document(runs: DataFrame, name: str) -> DataFrame:
    return (
        runs.groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "windows")).alias(name))
        .hint("merge")
    )


def _repeated_run_boundaries() -> Column:
    """Return alternating start and end offsets of the window runs that are in ``stretches`` but not in ``originals``."""

    def get_boundaries(column: str) -> Column:
        pairs = F.transform(
            column, lambda run: F.array(run["start"], run["start"] + run["windows"])
        )
        return F.coalesce(F.flatten(pairs), F.array())

    return F.sort_array(
        F.concat(get_boundaries("stretches"), get_boundaries("originals"))
    )


def _compute_removed_spans(
    text: bytes, boundaries: list[int], length: int, whole_characters: bool
) -> list[list[int]]:
    spans = []
    for begin, run_end in zip(boundaries[::2], boundaries[1::2]):
        if begin == run_end:
            continue
        end = run_end + length - 1
        while whole_characters and begin > 0 and text[begin] & 0xC0 == 0x80:
            begin -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if spans and begin <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([begin, end])
    return spans


def _remove_repeated_spans(length: int, whole_characters: bool) -> Column:
    @F.arrow_udf("kept binary, removed array<struct<start int, end int>>")
    def remove_spans(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        deduplicated, removed = [], []
        for text, boundaries in zip(texts, repeated, strict=True):
            text, boundaries = text.as_py(), boundaries.values.to_numpy().tolist()
            removed.append(
                _compute_removed_spans(text, boundaries, length, whole_characters)
            )
            offsets = [
                0,
                *(offset for span in removed[-1] for offset in span),
                len(text),
            ]
            deduplicated.append(
                b"".join(
                    text[begin:end] for begin, end in zip(offsets[::2], offsets[1::2])
                )
            )
        spans = np.array(
            [span for spans in removed for span in spans], np.int32
        ).reshape(-1, 2)
        span_lists = list_array(
            [len(spans) for spans in removed],
            pa.StructArray.from_arrays(spans.T, ["start", "end"]),
        )
        return pa.StructArray.from_arrays(
            [pa.array(deduplicated, pa.binary()), span_lists], ["kept", "removed"]
        )

    return remove_spans("bytes", F.coalesce("repeated", F.array()))


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    crowd: int = 2000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by offset in ``text``. Substrings never cross documents, may overlap, and
    are matched against the original input. Each row is returned with ``text`` replaced by ``n_bytes``, ``kept`` (the
    remaining bytes) and ``removed`` (the maximal byte spans, end exclusive); columns with those names are overwritten.
    With ``whole_characters``, spans are widened so that ``kept`` stays valid UTF-8.

    Null text is treated as empty. Null ids sort last, different texts with the same id are ordered by hash, and rows
    with the same id and text count as one document and get the same result. ``crowd`` is the skew threshold: an anchor
    with more stretches than this is spread over all shards. It does not affect the result. Long texts are never
    truncated, and empty input returns no rows.
    """
    if length < 2:
        raise ValueError("repeats must be at least 2 bytes long")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes")
    with scratch_folder(docs.sparkSession) as scratch:
        stretches = _find_recurring_stretches(docs, content, length, crowd, scratch)
        first_occurrences = _find_first_occurrence_runs(
            _resolve_anchor_skew(stretches, length, crowd, scratch), length, scratch
        )
        runs = _group_runs_by_document(stretches, "stretches")
        runs = runs.join(
            _group_runs_by_document(first_occurrences, "originals"),
            ROW_KEY_COLUMNS,
            "left",
        )
        repeated = materialise_as_table(
            runs.select(*ROW_KEY_COLUMNS, _repeated_run_boundaries().alias("repeated"))
        )

    texts = docs.select(
        *row_key(), content, F.struct("*").dropFields("text").alias("others")
    )
    results = texts.join(repeated.hint("merge"), ROW_KEY_COLUMNS, "left").select(
        "others",
        F.octet_length("bytes").cast("bigint").alias("n_bytes"),
        _remove_repeated_spans(length, whole_characters).alias("cut"),
    )
    passthrough = F.col("others").dropFields("n_bytes", "kept", "removed")
    return results.withColumn("others", passthrough).select(
        "others.*", "n_bytes", "cut.kept", "cut.removed"
    )


def drop_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Apply :func:`remove_repeats` to each document's text, respecting character boundaries.

    Documents whose text is entirely removed are dropped. Those without repeats, including empty or null ones, are unchanged.
    """
    # Pack the columns into a struct so none is overwritten, and blank its text field to avoid shuffling the text twice.
    row = F.struct("*").withField("text", F.substring("text", 1, 0))
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", row.alias("row")), length, whole_characters=True
    )
    text = F.concat("row.text", F.col("kept").cast("string"))
    updated_row = F.col("row").withField("text", text)
    # Use a generator because a filter would evaluate the span removal UDF twice.
    return deduplicated.select(
        F.inline(
            F.when(
                (F.col("n_bytes") == 0) | (F.octet_length("kept") > 0),
                F.array(updated_row),
            )
        )
    )
