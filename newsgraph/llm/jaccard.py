"""Exact Jaccard similarity self-join on word shingles, with matching documents clustered into connected components.

Identical shingle sets are deduplicated first. :mod:`newsgraph.llm.signatures` then indexes the sets by subset and
shingle signatures, so that matching sets share a posting list. Posting lists are not expanded into pairs of sets.
Instead, sets that often co-occur are grouped into *blocks* of bounded size, and the posting lists yield candidate
block pairs. The larger block of a pair is the ``host`` and the smaller is the ``visitor``. A *tile*, one host with a
bounded number of its visitors, is verified by a matrix product and returns one row per set, so a group of
near-duplicates is never enumerated pair by pair.

Each large stage is materialised as a table before the next begins, which releases its shuffle files.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.arrays import run_start_mask
from newsgraph.llm.batches import SLICE_BYTES, rebatch_by_key
from newsgraph.llm.corpus import ROW_KEY_COLUMNS, row_key, sanitize_text, with_row_key
from newsgraph.llm.shingles import (
    Similarity,
    overlaps,
    compute_shingle_sets,
    get_set_sizes,
)
from newsgraph.llm.signatures import (
    MIN_EVIDENCE,
    LONG_POSTING_LIST_SIZE,
    choose_size_boundary,
    profile_sets,
    find_shared_signatures,
)
from newsgraph.operators.components import connected_components
from newsgraph.operators.materialise import (
    materialise,
    materialise_as_table,
    materialise_with_stats,
)
from newsgraph.operators.skew import join_lookup
from newsgraph.settings import shuffle_partitions

# Block capacity is measured in slots (the "seats" column). A set uses one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 500

# A block's role in a tile. A host's sets are compared with each other in only one of its tiles.
_HOST_AND_SELF, _HOST, _VISITOR = range(3)


def _passes_size_filter(
    similarity: Similarity, larger_col: str, smaller_col: str
) -> Column:
    return similarity.percent * F.col(larger_col) <= 100 * F.col(smaller_col)


def _assign_blocks(
    postings: DataFrame, similarity: Similarity, slots_per_block: int
) -> DataFrame:
    """Assign each ``set_id`` to a ``block``, with the block's approximate slot count in ``seats``.

    A posting list's leader is its minimum ``set_id``. A set is grouped under the leader of its longest list if that
    list reaches ``LONG_POSTING_LIST_SIZE``, and otherwise under the similarly sized leader it co-occurs with most.
    Oversized groups are split across several blocks. The assignment affects only performance.
    """
    posting_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"),
        F.min("set_id").alias("leader"),
        F.min_by("size", "set_id").alias("leader_size"),
    )
    cooccurrences = (
        postings.join(posting_stats.filter("length > 1"), "signature")
        .groupBy("set_id", "size", "leader", "leader_size")
        .agg(F.sum("evidence").alias("evidence"), F.max("length").alias("length"))
    )
    is_similar_size = _passes_size_filter(
        similarity, "size", "leader_size"
    ) & _passes_size_filter(similarity, "leader_size", "size")
    is_long = F.col("length") >= LONG_POSTING_LIST_SIZE
    priority = F.struct(
        F.when(is_long, F.col("length")).otherwise(0), "evidence", "leader"
    )
    best_candidate = F.max(
        F.when(
            is_long | (is_similar_size & (F.col("evidence") >= MIN_EVIDENCE)), priority
        )
    )
    group_id = F.coalesce(best_candidate["leader"], "set_id").alias("home")
    assignments = materialise_as_table(
        cooccurrences.groupBy("set_id", "size").agg(group_id)
    )

    slots = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_SLOT))
    group_sizes = assignments.groupBy("home").agg(
        F.least(slots, F.lit(slots_per_block)), F.ceil(slots / slots_per_block)
    )
    sized_assignments = join_lookup(
        assignments, group_sizes.toDF("home", "seats", "parts"), ["home"]
    )
    return sized_assignments.select(
        "set_id", F.xxhash64("home", F.pmod("set_id", "parts")).alias("block"), "seats"
    )


def _find_candidate_block_pairs(
    postings: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``host`` and smaller ``visitor`` block that may match, with the visitor's slot count in ``seats``."""
    block_postings = materialise_as_table(
        postings.join(blocks, "set_id")
        .groupBy("signature", "evidence", "seats", "block")
        .agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    hosts = block_postings.drop("evidence").toDF(
        "signature", "host_seats", "host", "host_least", "host_most"
    )
    is_similar_size = _passes_size_filter(
        similarity, "least", "host_most"
    ) & _passes_size_filter(similarity, "host_least", "most")
    return (
        block_postings.join(hosts, "signature")
        .filter(
            F.expr("seats < host_seats OR seats = host_seats AND block < host")
            & is_similar_size
        )
        .groupBy("host", F.col("block").alias("visitor"), "seats")
        .agg(F.sum("evidence").alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .drop("evidence")
    )


def _plan_tiles(
    block_pairs: DataFrame, blocks: DataFrame, slots_per_block: int
) -> DataFrame:
    """Return the ``role`` of each ``block`` in each ``tile``. A host's tile count scales with its visitors' slots."""
    self_pairs = (
        blocks.groupBy("block")
        .count()
        .filter("count > 1")
        .select("block", "block", F.lit(0))
    )
    block_pairs = materialise_as_table(block_pairs.union(self_pairs))
    tile_counts = block_pairs.groupBy("host").agg(
        (1 + F.floor(F.sum("seats") / slots_per_block)).alias("sittings")
    )
    visitor_role = F.when(F.col("visitor") == F.col("host"), _HOST_AND_SELF).otherwise(
        _VISITOR
    )
    roles = F.create_map(F.lit(_HOST), "host", visitor_role, "visitor")
    tile = F.xxhash64("host", F.pmod("visitor", "sittings")).alias("tile")
    return materialise(
        join_lookup(block_pairs, tile_counts, ["host"])
        .select(tile, F.explode(roles).alias("role", "block"))
        .groupBy("tile", "block")
        .agg(F.min("role").alias("role"))
    )


def _label_components(
    adjacency: np.ndarray, rows: slice, columns: slice, n_sets: int
) -> np.ndarray:
    """Label each set in a tile with the minimum index in its connected component."""
    roots = np.arange(n_sets, dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        roots[rows] = np.minimum(
            roots[rows], np.where(adjacency, roots[columns], n_sets).min(axis=1)
        )
        roots[columns] = np.minimum(
            roots[columns], np.where(adjacency, roots[rows, None], n_sets).min(axis=0)
        )
        roots = roots[roots]
    return roots


def _verify_tile(
    sets: list[np.ndarray],
    roles: np.ndarray,
    doc_counts: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's component label and number of matching documents within a tile."""
    n_sets = len(sets)
    n_host_sets = int(np.count_nonzero(roles != _VISITOR))
    rows = slice(n_host_sets)
    columns = slice(0 if roles[0] == _HOST_AND_SELF else n_host_sets, n_sets)
    sizes = get_set_sizes(sets)
    adjacency = similarity.links(
        overlaps(sets, rows, columns), sizes[rows, None], sizes[columns]
    )
    adjacency = np.triu(adjacency, 1 - columns.start)
    match_counts = np.zeros(n_sets, np.int64)
    match_counts[rows] += adjacency @ doc_counts[columns]
    match_counts[columns] += doc_counts[rows] @ adjacency
    return _label_components(adjacency, rows, columns, n_sets), match_counts


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", "text", SLICE_BYTES):
        sets = compute_shingle_sets(batch["text"], similarity.words)
        tiles, roles, ids, doc_counts = (
            batch[name].to_numpy() for name in ("tile", "role", "set_id", "copies")
        )
        roots = np.empty_like(ids)
        match_counts = np.empty_like(ids)
        for bounds in pairwise([*np.flatnonzero(run_start_mask(tiles)), len(tiles)]):
            tile = slice(*bounds)
            root_indices, match_counts[tile] = _verify_tile(
                sets[tile], roles[tile], doc_counts[tile], similarity
            )
            roots[tile] = ids[tile][root_indices]
        yield pa.record_batch(
            {"set_id": ids, "root": roots, "partners": match_counts}
        ).filter(match_counts > 0)


def _link_sets(
    docs: DataFrame,
    sets: DataFrame,
    blocks: DataFrame,
    tiles: DataFrame,
    similarity: Similarity,
):
    """Return the ``component`` and matching document count (``partners``) of each ``set_id`` that has a match."""
    candidate_sets = sets.join(
        blocks.join(tiles.select("block").distinct(), "block"), "set_id"
    )
    texts = docs.select(*row_key(), sanitize_text().alias("text"))
    candidate_docs = join_lookup(
        texts,
        candidate_sets.select("first.*", "set_id", "copies", "block").drop("doc_id"),
        ROW_KEY_COLUMNS,
    )
    edges = materialise_as_table(
        join_lookup(
            materialise_as_table(candidate_docs.dropDuplicates(["set_id"])),
            tiles,
            ["block"],
        )
        .select("tile", "role", "set_id", "copies", "text")
        .repartition(shuffle_partitions(docs.sparkSession), "tile")
        .sortWithinPartitions("tile", "role", "set_id")
        .mapInArrow(
            partial(_verify_tiles, similarity=similarity),
            "set_id bigint, root bigint, partners bigint",
        )
    )
    components = connected_components(
        edges.selectExpr("set_id AS first", "root AS second")
    )
    match_counts = edges.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    return match_counts.join(components.toDF("set_id", "component"), "set_id")


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, boundary: int | None, slots_per_block: int
) -> DataFrame:
    """Return each row's ``doc_id``, row key and ``size``, plus ``n_links`` and its cluster's ``first`` if matched."""
    profiles = profile_sets(docs, similarity)
    postings = find_shared_signatures(
        docs,
        profiles,
        similarity,
        boundary or choose_size_boundary(profiles, similarity),
    )
    blocks = _assign_blocks(postings, similarity, slots_per_block)
    sets = (
        profiles.filter("size > 0")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id")).alias("first"),
        )
    )
    tiles = _plan_tiles(
        _find_candidate_block_pairs(postings, blocks, similarity),
        blocks,
        slots_per_block,
    )
    components = _link_sets(docs, sets, blocks, tiles, similarity)
    matched_sets = materialise(
        sets.join(components, "set_id", "left")
        .selectExpr(
            "set_id",
            "first",
            "nvl(component, set_id) AS class",
            "copies - 1 + nvl(partners, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = matched_sets.groupBy("class").agg(F.min("first").alias("first"))
    clusters = join_lookup(matched_sets.drop("first"), representatives, ["class"]).drop(
        "class"
    )
    return join_lookup(
        profiles.select("doc_id", *ROW_KEY_COLUMNS, "set_id", "size"),
        clusters,
        ["set_id"],
        "left",
    )


def jaccard_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    boundary: int | None = None,
    slots_per_block: int = 1000,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row. ``component_id`` is the minimum
    id in the row's connected component, including its own, and ``n_links`` counts the other rows it matches directly.
    The threshold is inclusive. Shingles and sets are compared by 64-bit hashes.

    Texts that are null or have no words never match. Duplicate rows match each other like any identical texts. Rows
    with a null id match as usual, and a component containing only such rows has a null id. Other columns are ignored,
    texts are never truncated, and empty input gives empty output.

    ``boundary`` is the minimum size of a large set and is chosen by cost if omitted. Neither it nor the block capacity,
    ``slots_per_block``, affects the result.
    """
    return _cluster_documents(docs, similarity, boundary, slots_per_block).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(first.doc_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), slots_per_block: int = 1000
) -> DataFrame:
    """Keep only the row with the minimum id in each :func:`jaccard_classes` component, preserving all columns."""
    matched_docs = _cluster_documents(docs, similarity, None, slots_per_block).filter(
        "n_links > 0"
    )
    is_first = F.expr("ordinal = first.ordinal AND variant = first.variant").alias(
        "is_first"
    )
    duplicates = materialise_with_stats(
        matched_docs.groupBy(*ROW_KEY_COLUMNS, is_first)
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    keyed_docs = with_row_key(docs)
    deduped = join_lookup(
        keyed_docs, duplicates.named(*ROW_KEY_COLUMNS), ROW_KEY_COLUMNS, "anti"
    )
    keys_to_restore = duplicates.rows.filter("is_first").select(*ROW_KEY_COLUMNS)
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            join_lookup(
                keyed_docs, keys_to_restore, ROW_KEY_COLUMNS, "semi"
            ).dropDuplicates(ROW_KEY_COLUMNS)
        )
    return deduped.select("row.*")
