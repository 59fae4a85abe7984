"""Approximate nearest neighbour search over sparse unit vectors by cosine similarity, with bounded error.

Vectors are partitioned into cells around k-means centres, whose number grows with the square root of the vector count.
Each cell is split into rings by angle from its centre, which isolates outliers, and each ring into size-limited blocks.
Each query vector first searches one block of its own cell. It then probes only the rings that, by the triangle
inequality for angles, could improve on its k-th best match by more than the tolerance. Each task multiplies one block
by one batch of queries and emits only the top matches per query.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.operators.materialise import (
    SizedDataFrame,
    materialise,
    materialise_with_stats,
)
from newsgraph.operators.ranks import top_per_group
from newsgraph.operators.skew import join_lookup

BLOCK_SIZE = 512
CENTRE_TERMS = 256
_CENTRE_ITERATIONS = 5
_RING_RADIANS = 0.15
_QUERIES_PER_MEMBER = 8

_VECTOR = ["key", "terms", "weights"]
_RING = ["cell", "ring"]
_ASSIGNED_VECTOR_SCHEMA = (
    "key string, terms array<string>, weights array<double>, angles array<double>"
)
_MATCH_SCHEMA = "key string, neighbour string, similarity double"

# Pickle this module into task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_dense_matrix(vectors: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    terms = vectors["terms"].combine_chunks()
    columns = pc.index_in(terms.flatten(), value_set=vocabulary).fill_null(
        len(vocabulary)
    )
    matrix = np.zeros((len(vectors), len(vocabulary) + 1))
    matrix[terms.value_parent_indices(), columns] = pc.list_flatten(vectors["weights"])
    return matrix[:, :-1]


def _dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    vocabulary = pc.unique(pc.list_flatten(right["terms"]))
    right_matrix = _to_dense_matrix(right, vocabulary).T
    offsets = range(0, len(left), BLOCK_SIZE)
    return np.vstack(
        [
            _to_dense_matrix(left.slice(offset, BLOCK_SIZE), vocabulary) @ right_matrix
            for offset in offsets
        ]
    )


def _top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top matches, excluding itself. Takes ``k + 1`` candidates to allow for the self-match."""
    similarities = (
        _dot_products(queries, candidates)
        if len(queries) and len(candidates)
        else np.zeros((0, 0))
    )
    top_indices = np.argsort(-similarities, axis=1)[:, : k + 1]
    rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
    columns = top_indices.ravel()
    matches = [
        queries["key"].take(rows),
        candidates["key"].take(columns),
        similarities[rows, columns],
    ]
    return pa.table(matches, names=["key", "neighbour", "similarity"]).filter(
        pc.field("key") != pc.field("neighbour")
    )


def _compute_centres(assignments: DataFrame) -> pa.Table:
    """Sum the vectors in each ``cell``. The error bound holds for any centre, so only the top terms are kept."""
    return (
        assignments.select("cell", F.inline(F.arrays_zip("terms", "weights")))
        .groupBy("cell", "terms")
        .agg(F.sum("weights").alias("weights"))
        .transform(top_per_group, ["cell"], [F.desc("weights"), "terms"], CENTRE_TERMS)
        .groupBy("cell")
        .agg(F.collect_list(F.struct("terms", "weights")).alias("main"))
        .select("main.terms", "main.weights")
        .toArrow()
    )


def _assign_cells(vectors: DataFrame, centres: pa.Table) -> DataFrame:
    """Add each vector's ``angles`` to the centres, and the index of the nearest centre as its ``cell``."""
    centre_norms = np.array(
        [math.hypot(*weights) for weights in centres["weights"].to_pylist()]
    )

    def add_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            angles = np.arccos(
                np.clip(_dot_products(pa.table(batch), centres) / centre_norms, -1, 1)
            )
            yield batch.append_column("angles", pa.array(list(angles)))

    nearest_centre = F.expr("int(array_position(angles, array_min(angles)) - 1)")
    return vectors.mapInArrow(add_angles, _ASSIGNED_VECTOR_SCHEMA).withColumn(
        "cell", nearest_centre
    )


def _cluster_vectors(
    vectors: SizedDataFrame, block_size: int, min_cell_size: int
) -> DataFrame:
    """Cluster the vectors, adding ``angles``, ``cell`` and ``ring`` columns.

    Each iteration recomputes the centres and seeds new ones at the vectors farthest from any centre. Centres with
    fewer than ``min_cell_size`` vectors are then dropped, unless that would leave none.
    """
    assignments = vectors.rows.withColumns(
        {"angles": F.array(F.lit(0.0)), "cell": F.lit(0)}
    )
    if vectors.count > block_size:
        seeds_per_iteration = math.ceil(
            min(vectors.count / block_size / 2, math.sqrt(vectors.count))
        )
        for _ in range(_CENTRE_ITERATIONS):
            outliers = assignments.orderBy(
                F.round(F.array_min("angles"), 1).desc(), F.xxhash64("key")
            ).limit(seeds_per_iteration)
            assignments = _assign_cells(
                vectors.rows,
                _compute_centres(
                    assignments.union(outliers.withColumn("cell", F.xxhash64("key")))
                ),
            )
        valid_cells = materialise_with_stats(
            assignments.groupBy("cell").count().filter(F.col("count") >= min_cell_size)
        )
        if valid_cells.count:
            assignments = _assign_cells(
                vectors.rows,
                _compute_centres(
                    join_lookup(assignments, valid_cells, ["cell"], "semi")
                ),
            )
    return materialise(
        assignments.withColumn("ring", F.floor(F.array_min("angles") / _RING_RADIANS))
    )


def _find_candidate_rings(
    vectors: DataFrame, rings: SizedDataFrame, kth_matches: DataFrame, tolerance: float
) -> DataFrame:
    """Pair each vector with the rings that could improve on its k-th best match by more than ``tolerance``."""
    min_angle = F.greatest(
        F.col("angle") - F.col("outer"), F.col("inner") - F.col("angle"), F.lit(0.0)
    )
    queries = (
        vectors.join(kth_matches.select("key", "similarity"), "key", "left")
        .withColumn("searched", F.expr("if(blocks = 1, cell, -1)"))
        .select(
            *_VECTOR,
            "similarity",
            "searched",
            F.posexplode("angles").alias("cell", "angle")
        )
        .filter("cell != searched")
    )
    may_improve = F.col("similarity").isNull() | (
        F.cos(min_angle) > F.col("similarity") + tolerance
    )
    return join_lookup(queries, rings, ["cell"]).filter(may_improve)


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float,
    block_size: int = BLOCK_SIZE,
    pair_counter: Accumulator | None = None,
) -> DataFrame:
    """Find the top ``k`` other keys by ``similarity`` for each (``key``, ``terms``, ``weights``), as ``neighbour``.

    Similarities are exact, and the similarity at each ``rank_no`` is at most ``tolerance`` below the optimum. If given,
    ``pair_counter`` accumulates the number of pairs compared, which shows how effective pruning is on the data.
    """

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        if pair_counter is not None:
            pair_counter.add(len(queries) * len(block))
        return _top_k_matches(queries, block, k)

    def search_within_block(block: pa.Table) -> pa.Table:
        return search_block(block, block)

    assignments = _cluster_vectors(
        materialise_with_stats(vectors.select(_VECTOR)), block_size, k + 1
    )
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    block_id = F.expr("pmod(xxhash64(key, 1), blocks)")
    cell_vectors = join_lookup(
        assignments, assignments.groupBy("cell").agg(num_blocks), ["cell"]
    ).withColumn("block", block_id)
    initial_matches = materialise(
        cell_vectors.drop("angles")
        .groupBy("cell", "block")
        .applyInArrow(search_within_block, _MATCH_SCHEMA)
    )
    kth_matches = top_per_group(
        initial_matches, ["key"], [F.desc("similarity")], k
    ).filter(F.col("rank_no") == k)

    angle_bounds = F.min(F.array_min("angles")).alias("inner"), F.max(
        F.array_min("angles")
    ).alias("outer")
    rings = materialise_with_stats(
        assignments.groupBy(_RING).agg(*angle_bounds, num_blocks)
    )
    ring_vectors = join_lookup(assignments, rings, _RING).withColumn("block", block_id)
    probes = _find_candidate_rings(cell_vectors, rings, kth_matches, tolerance)
    num_batches = F.ceil(F.count("*") / (block_size * _QUERIES_PER_MEMBER)).alias(
        "batches"
    )
    batch_counts = materialise_with_stats(probes.groupBy(_RING).agg(num_batches))
    group_keys = [*_RING, "block", "batch"]
    queries = join_lookup(probes, batch_counts, _RING).selectExpr(
        "*",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(key, 2), batches) AS batch",
    )
    candidates = join_lookup(ring_vectors, batch_counts, _RING).withColumn(
        "batch", F.expr("explode(sequence(0L, batches - 1))")
    )
    # Both sides derive from ``assignments``, so re-alias their columns to avoid ambiguous references in the cogroup.
    queries, candidates = (
        df.select(*group_keys, *_VECTOR).toDF(*group_keys, *_VECTOR).groupBy(group_keys)
        for df in (queries, candidates)
    )
    probe_matches = queries.cogroup(candidates).applyInArrow(
        search_block, _MATCH_SCHEMA
    )
    matches = initial_matches.unionByName(probe_matches).dropDuplicates(
        ["key", "neighbour"]
    )
    return top_per_group(matches, ["key"], [F.desc("similarity"), "neighbour"], k)
