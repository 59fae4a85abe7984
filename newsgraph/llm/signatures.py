"""Size-aware candidate generation for the Jaccard join (based on Deng, Tao and Li, 2018).

Matching sets share two shingles in their *prefixes*, their few rarest shingles. A *small* set enumerates the two-element
subsets of its prefix: this is quadratic in its size, but one shared subset yields a candidate pair. A *large* set is added
to the posting list of each prefix shingle: this is linear, but the lists must be scanned for sets that share two. The
size boundary between small and large sets is chosen to minimise the total estimated cost.

Shingle frequencies are first estimated within batches, which in a large corpus misses passages shared by a few dozen
texts. A large set therefore indexes an *extended prefix*, and once all posting lists are counted it drops one of its
longest lists per extra shingle. This prunes pairs that share only a short passage, while matching sets still share two lists.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.arrays import combine_hashes, run_start_mask
from newsgraph.llm.batches import list_array, split_batches
from newsgraph.llm.corpus import row_key, sanitize_text
from newsgraph.llm.recurring import (
    with_deterministic_order,
    filter_recurring_keys,
    sightings,
)
from newsgraph.llm.shingles import (
    SHARED_PER_SPARE,
    Similarity,
    hash_sets,
    build_inverted_index,
    compute_shingle_sets,
    get_set_sizes,
)
from newsgraph.operators.materialise import materialise_as_table

# Minimum evidence score for a candidate pair: one shared subset, or two shared posting lists.
MIN_EVIDENCE = 2

# Sets in a posting list this long are compared in blocks, which caps the cost of scanning a list.
LONG_POSTING_LIST_SIZE = 64

# Shingle frequencies are aggregated into this many one-byte buckets, regardless of corpus size.
_FREQUENCY_BUCKETS = 1 << 22

# Above this set size, enumerating subsets is never cheaper than scanning posting lists.
_MAX_SIZE_BOUNDARY = 1000


def _profile_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = compute_shingle_sets(batch["text"], similarity.words)
        ids, sizes = hash_sets(sets), get_set_sizes(sets)
        distinct_rows = np.unique(ids, return_index=True)[1]
        shingles, set_indices = build_inverted_index(
            [sets[row] for row in distinct_rows]
        )
        set_indices = distinct_rows[set_indices]
        n_unshared = sizes - np.bincount(set_indices, minlength=len(sets))

        run_starts = np.flatnonzero(run_start_mask(shingles))
        set_order = np.argsort(set_indices[run_starts])
        counts = [
            (shingles[run_starts] % _FREQUENCY_BUCKETS).astype(np.int32),
            np.diff(run_starts, append=len(shingles)),
        ]
        shared_counts = pa.StructArray.from_arrays(
            [values[set_order] for values in counts], ["cell", "sets"]
        )
        yield (
            batch.drop_columns("text")
            .append_column("set_id", ids)
            .append_column("size", sizes)
            .append_column(
                "contested", np.maximum(similarity.prefix_length(sizes) - n_unshared, 0)
            )
            .append_column(
                "common",
                list_array(
                    np.bincount(set_indices[run_starts], minlength=len(sets)),
                    shared_counts,
                ),
            )
        )


def profile_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's ``doc_id``, row key, ``set_id`` and ``size``, with statistics for planning the search.

    ``contested`` counts the shingles that its prefix must share with other sets in its batch. ``common`` holds the bucket
    and set count of each shingle shared within the batch, recorded on just one of the rows that contain it.
    """
    schema = """doc_id bigint, ordinal bigint, variant bigint, set_id bigint, size bigint, contested bigint,
        common array<struct<cell int, sets bigint>>"""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), *row_key(), sanitize_text().alias("text")
    )
    return materialise_as_table(
        texts.mapInArrow(partial(_profile_batches, similarity=similarity), schema)
    )


def _estimate_log_frequencies(profiles: DataFrame) -> np.ndarray:
    """Estimate each bucket's log frequency. This only orders the shingles, and any order finds all matches."""
    log_frequency = F.ceil(F.log2(F.sum("sets"))).cast("tinyint").alias("level")
    buckets = (
        profiles.select(F.inline("common")).groupBy("cell").agg(log_frequency).toArrow()
    )
    log_frequencies = np.zeros(_FREQUENCY_BUCKETS, np.int8)
    log_frequencies[buckets["cell"].to_numpy()] = buckets["level"].to_numpy()
    return log_frequencies


def choose_size_boundary(profiles: DataFrame, similarity: Similarity) -> int:
    """Choose the size at which sets count as large, minimising subsets enumerated plus postings written and scanned."""
    by_size = (
        profiles.filter(F.col("size") < _MAX_SIZE_BOUNDARY)
        .groupBy("size")
        .agg(F.count("*"), F.sum("contested"))
    )
    size, n_sets, n_shared = np.array(by_size.collect(), np.int64).reshape(-1, 3).T
    prefix = similarity.prefix_length(size)
    small_cost = n_sets * prefix * (prefix - 1) // 2
    large_cost = n_sets * prefix + n_shared * LONG_POSTING_LIST_SIZE // 2
    boundaries = np.arange(1, _MAX_SIZE_BOUNDARY + 1)[:, None]
    costs = (size < boundaries) @ small_cost + (
        size >= similarity.least_overlap(boundaries)
    ) @ large_cost
    return int(costs.argmin()) + 1


def _generate_signatures(
    batches: Iterator[pa.RecordBatch],
    similarity: Similarity,
    commonness: Broadcast,
    boundary: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = compute_shingle_sets(batch["text"], similarity.words)
        ids, rows = np.unique(hash_sets(sets), return_index=True)
        sizes, signatures = get_set_sizes(sets)[rows], []
        lengths = similarity.prefix_length(sizes).tolist()
        extensions = similarity.spare_length(sizes).tolist()
        for row, size, length, extension in zip(
            rows, sizes.tolist(), lengths, extensions, strict=True
        ):
            rarest = sets[row][
                np.argsort(
                    commonness.value[sets[row] & (_FREQUENCY_BUCKETS - 1)],
                    kind="stable",
                )[: length + extension]
            ]
            prefix = rarest[:length]
            # Very small sets can match on a single shared shingle.
            subsets = prefix if similarity.least_overlap(size) < 2 else prefix[:0]
            if size < boundary:
                first, second = np.triu_indices(length, 1)
                subsets = np.concatenate(
                    (subsets, combine_hashes(prefix[first], prefix[second]))
                )
            posting_keys = (
                rarest if size >= similarity.least_overlap(boundary) else prefix[:0]
            )
            # The lowest bit encodes the signature type: 1 for a subset, 0 for a posting list.
            signatures.append(np.concatenate((subsets | 1, posting_keys >> 1 << 1)))
        counts = get_set_sizes(signatures)
        keys = np.concatenate(signatures).view(np.int64)
        set_columns = {
            "set_id": np.repeat(ids, counts),
            "size": np.repeat(sizes, counts),
        }
        yield pa.record_batch(
            {"signature": keys, **set_columns, "sighting": sightings(keys)}
        )


def _required_signatures(similarity: Similarity) -> Column:
    """Aggregate a set's distinct signatures, excluding its :meth:`Similarity.spare_length` longest posting lists."""
    is_subset = F.col("signature").bitwiseAND(1) == 1
    posting_keys = F.sort_array(
        F.collect_set(F.when(~is_subset, F.struct("frequency", "signature")))
    )["signature"]
    extension = F.expr(
        f"greatest((size * {similarity.percent} + 99) DIV 100 - 2, 0) DIV {SHARED_PER_SPARE}"
    )
    rarest_keys = F.slice(
        posting_keys,
        1,
        F.greatest(F.size(posting_keys) - extension, F.lit(0)).cast("int"),
    )
    return F.concat(F.collect_set(F.when(is_subset, F.col("signature"))), rarest_keys)


def find_shared_signatures(
    docs: DataFrame, profiles: DataFrame, similarity: Similarity, boundary: int
) -> DataFrame:
    """Return one row per set and required recurring ``signature``, with ``set_id``, ``size`` and an ``evidence`` score."""
    log_frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(profiles)
    )
    generate = partial(
        _generate_signatures,
        similarity=similarity,
        commonness=log_frequencies,
        boundary=boundary,
    )
    schema = "signature bigint, set_id bigint, size bigint, sighting tinyint"
    entries = with_deterministic_order(docs, sanitize_text().alias("text")).mapInArrow(
        generate, schema
    )
    by_set = filter_recurring_keys(entries, "signature", ["set_id"]).groupBy(
        "set_id", "size"
    )
    required = by_set.agg(_required_signatures(similarity).alias("signatures"))
    shared = materialise_as_table(
        required.select(F.explode("signatures").alias("signature"), "set_id", "size")
    )
    return shared.withColumn("evidence", 1 + F.col("signature").bitwiseAND(1))
