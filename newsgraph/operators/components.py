"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.operators.materialise import (
    SizedDataFrame,
    materialise,
    materialise_as_table,
    materialise_with_stats,
)
from newsgraph.operators.skew import join_lookup

_STEPS_PER_TABLE = 4


def _distinct_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("first"), F.greatest(
        src_col, dst_col
    ).alias("second")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _relabel_edges(
    edges: DataFrame, mapping: SizedDataFrame, step: int
) -> SizedDataFrame:
    """Relabel both endpoints of each edge using ``mapping``, then drop self-loops and duplicates."""
    for endpoint in ("first", "second"):
        edges = join_lookup(
            edges, mapping.named(endpoint, f"new_{endpoint}"), [endpoint]
        )
    materialise_fn = materialise if step % _STEPS_PER_TABLE else materialise_as_table
    return materialise_with_stats(
        _distinct_edges(edges, "new_first", "new_second"), materialise_fn
    )


def _ends(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(first, second)) AS node", "first AS lower")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a numeric ``component`` to each ``node`` connected to another by ``edges`` (``first``, ``second``).

    Nodes get IDs in hash order, and each step merges every node into the lowest ID in its neighbourhood. This
    contracts a star in one step and shortens a path by a constant factor regardless of node names, so the number of
    steps is logarithmic and each processes fewer edges than the last.
    """
    edges = materialise(_distinct_edges(edges, "first", "second"))
    nodes = (
        _ends(edges)
        .select("node")
        .distinct()
        .sortWithinPartitions(F.xxhash64("node"), "node")
    )
    parent_mappings = [
        materialise_with_stats(
            nodes.withColumn("parent", F.monotonically_increasing_id())
        )
    ]
    remaining_edges = _relabel_edges(edges, parent_mappings[0], len(parent_mappings))
    while remaining_edges.count:
        parents = (
            _ends(remaining_edges.rows)
            .groupBy("node")
            .agg(F.min("lower").alias("parent"))
        )
        parent_mappings.append(remaining_edges.derive(parents, at_most_times=2))
        remaining_edges = _relabel_edges(
            remaining_edges.rows, parent_mappings[-1], len(parent_mappings)
        )

    components = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        joined = join_lookup(
            parents.rows, components.named("parent", "component"), ["parent"], "left"
        )
        components = parents.derive(
            joined.selectExpr("node", "nvl(component, parent) AS parent"),
            at_most_times=1,
        )
    return components.rows.toDF("node", "component")
