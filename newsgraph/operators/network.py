"""Algorithms on an undirected weighted graph, given as an edge list (``first``, ``second``, ``weight``)."""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.operators.materialise import materialise, materialise_with_stats
from newsgraph.operators.ranks import top_value_by_weight
from newsgraph.operators.skew import SALT, HotKeys, join_lookup
from newsgraph.settings import shuffle_partitions

_ITERATIONS_PER_CHECKPOINT = 5
_LEVELS_PER_CHECKPOINT = 32

Step = Callable[[DataFrame], DataFrame]


def _to_directed_edges(
    links: DataFrame, src_col: str = "first", dst_col: str = "second"
) -> DataFrame:
    both_directions = F.array(
        F.struct(src_col, dst_col),
        F.struct(F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col)),
    )
    return links.select(F.inline(both_directions).alias("node", "neighbour"), "weight")


class _IndexedGraph:
    """A graph with numeric node IDs assigned in name order, for faster joins and aggregations."""

    def __init__(self, links: DataFrame):
        edges = materialise_with_stats(links)
        self.nodes = materialise_with_stats(
            _to_directed_edges(edges.rows)
            .groupBy(F.col("node").alias("name"))
            .agg(
                F.count("*").alias("degree"),
                F.sum("weight").alias("strength"),
                F.max("weight").alias("heaviest"),
            )
            .orderBy("name")
            .select(
                "name",
                F.monotonically_increasing_id().alias("node"),
                "degree",
                "strength",
                "heaviest",
            )
        )
        indexed_edges = edges.rows
        for endpoint in ("first", "second"):
            indexed_edges = join_lookup(
                indexed_edges, self.nodes.named(endpoint, f"{endpoint}_no"), [endpoint]
            )
        self.arcs = _to_directed_edges(
            indexed_edges if self.nodes.fits_broadcast else materialise(indexed_edges),
            "first_no",
            "second_no",
        )
        self._tasks = edges.tasks

    def _place(self, edges: DataFrame) -> tuple[DataFrame, Step]:
        """Return the edges, partitioned to avoid a shuffle per iteration, and a function joining node values to them.

        If the node values fit in a broadcast, edges are partitioned by neighbour; skew is bounded because a node's
        degree cannot exceed the node count. Otherwise, edges are partitioned by node with hot keys salted, and the
        values are shuffled to match.
        """
        if self.nodes.fits_broadcast:
            by_neighbour = edges.repartition(self._tasks, "neighbour")
            return by_neighbour, lambda node_values: by_neighbour.join(
                F.broadcast(node_values), "node"
            )
        hot_keys = HotKeys(edges, ["node"])
        by_node = hot_keys.scatter(edges).repartition(
            shuffle_partitions(edges.sparkSession), "node", SALT
        )
        return by_node, lambda node_values: by_node.join(
            hot_keys.replicate(node_values).hint("shuffle_hash"), ["node", SALT]
        )

    def iterate(
        self,
        edges: DataFrame,
        node_values: DataFrame,
        iterations: int,
        aggregate_messages: Step,
    ) -> DataFrame:
        """Run message passing: each iteration sends every node's row along its edges and aggregates by neighbour.

        Rows of ``node_values`` must be no wider than those of ``nodes``, whose size decides whether they are broadcast.
        """
        partitioned_edges, send_messages = self._place(edges)
        try:
            partitioned_edges.persist().count()
            for iteration in range(1, iterations + 1):
                node_values = aggregate_messages(
                    send_messages(node_values)
                ).withColumnRenamed("neighbour", "node")
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    node_values = materialise(node_values)
        finally:
            partitioned_edges.unpersist()
        return node_values


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank from uniform initial ranks as (``name``, ``degree``, ``rank``). Ranks sum to 1."""
    graph = _IndexedGraph(links)
    mass = (
        1
        - damping
        + damping * F.sum(F.col("mass") * F.col("weight") / F.col("strength"))
    ).alias("mass")
    # Edges are symmetric, so each iteration can recompute the strength (weighted degree) and avoid a join.
    strength = F.sum("weight").alias("strength")
    initial_state = graph.nodes.rows.selectExpr("node", "strength", "1D AS mass")
    final_state = graph.iterate(
        graph.arcs,
        initial_state,
        iterations,
        lambda messages: messages.groupBy("neighbour").agg(strength, mass),
    )
    rank = (F.col("mass") / graph.nodes.count).alias("rank")
    return graph.nodes.rows.join(final_state, "node").select("name", "degree", rank)


def propagate_labels(links: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous label propagation and return each node's ``name``, ``label`` and community size (``members``).

    Neighbours' votes are weighted by edge weight. Each node also votes for its own label with its maximum edge
    weight, which prevents labels from oscillating between two nodes. Ties go to the smallest label.
    """
    graph = _IndexedGraph(links)
    nodes = graph.nodes.rows
    votes = F.sum("weight").alias("votes")
    top_label = top_value_by_weight("choice", "votes").alias("choice")

    def aggregate_votes(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("neighbour", "choice")
            .agg(votes)
            .groupBy("neighbour")
            .agg(top_label)
        )

    edges_with_self_loops = graph.arcs.union(nodes.select("node", "node", "heaviest"))
    final_state = graph.iterate(
        edges_with_self_loops,
        nodes.selectExpr("node", "node AS choice"),
        iterations,
        aggregate_votes,
    )
    community_sizes = final_state.groupBy("choice").agg(F.count("*").alias("members"))
    labels = community_sizes.join(
        nodes.selectExpr("node AS choice", "name AS label"), "choice"
    )
    labelled_nodes = join_lookup(
        nodes.join(final_state, "node"), graph.nodes.derive(labels, 1), ["choice"]
    )
    return labelled_nodes.select("name", "label", "members")


def breadth_first_search(links: DataFrame, source: str) -> DataFrame:
    """Return each ``node`` reachable from ``source`` with its distance (``hops``) and smallest predecessor (``via``)."""
    edges = _to_directed_edges(materialise(links))
    source_df = (
        edges.filter(F.col("node") == source)
        .selectExpr("node", "0 AS hops", "string(NULL) AS via")
        .distinct()
    )
    previous_frontier = frontier = materialise_with_stats(source_df)
    levels = [frontier.rows]
    for hops in count(1):
        if not frontier.count:
            return reduce(DataFrame.unionByName, levels)
        # In an undirected graph, any visited neighbour is in the current or previous frontier.
        visited = previous_frontier.rows.union(frontier.rows)
        neighbours = join_lookup(edges, frontier, ["node"], "semi").select(
            "neighbour", F.lit(hops), "node"
        )
        distances = (
            visited.union(neighbours)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("via").alias("via"))
        )
        previous_frontier = frontier
        frontier = materialise_with_stats(distances.filter(F.col("hops") == hops))
        levels.append(frontier.rows)
        if len(levels) > _LEVELS_PER_CHECKPOINT:
            merged_levels = reduce(DataFrame.unionByName, levels).coalesce(
                shuffle_partitions(edges.sparkSession)
            )
            levels = [materialise(merged_levels)]
