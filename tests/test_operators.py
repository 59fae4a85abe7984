import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgraph.operators.components import connected_components
from newsgraph.operators.materialise import materialise_with_stats
from newsgraph.operators.neighbours import nearest_neighbours
from newsgraph.operators.network import breadth_first_search, page_rank
from newsgraph.operators.pairs import TILE_LENGTH, find_recurring_pairs
from newsgraph.operators.ranks import top_per_group, values_at_ranks
from newsgraph.operators.skew import SALT, HotKeys, join_lookup
from tests.support import get_physical_plan, collect_sorted_tuples

EDGE_SCHEMA = "first string, second string, weight long"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 <> 1 THEN string(id DIV 2) END AS key"
    return spark.range(0, 600, 1, 24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, any_size, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("none", 4), (None, 5)],
        "key string, label int",
    )
    assert collect_sorted_tuples(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_when_small(skewed, request):
    lookup_df = skewed.groupBy("key").count()
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed, lookup_df, ["key"])
    )
    request.getfixturevalue("as_if_large")
    assert "SortMergeJoin [key" in get_physical_plan(
        join_lookup(skewed, lookup_df, ["key"])
    )


def test_salting_distributes_identical_hot_key_rows(skewed, as_if_large):
    hot_keys = HotKeys(skewed, ["key"])
    rows_per_salt = dict(
        collect_sorted_tuples(
            hot_keys.scatter(skewed).filter("key = 'hot'").groupBy(SALT).count()
        )
    )
    assert sum(rows_per_salt.values()) == 200 and max(rows_per_salt.values()) < 70
    assert collect_sorted_tuples(
        skewed.filter(hot_keys.is_hot()).select("key").distinct()
    ) == [("hot",), (None,)]


def test_measured_size_includes_nested_strings(spark):
    stats = materialise_with_stats(
        spark.range(4).selectExpr(
            "array(struct(repeat('x', 1000 * id)), NULL) AS nested"
        )
    )
    assert stats.count == 4 and 6000 < stats.size_bytes < 7000


def test_top_per_group_limits_rows_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [F.desc("value")], 1)
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)
    assert collect_sorted_tuples(top_df.drop("rank_no")) == collect_sorted_tuples(
        skewed.groupBy("key").max("value")
    )


def test_values_at_ranks_match_full_sort(spark):
    rng = random.Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(301)
        ],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(200)],
        "tied": [rng.choice([-0.0, 0.0, 2.5]) for _ in range(50)],
        "single": [-3.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    ranks = {
        "first": lambda n: F.lit(1),
        "middle": lambda n: F.ceil(n / 2),
        "last": lambda n: n,
    }
    result_df = values_at_ranks(
        spark.createDataFrame(rows, "key string, value double"), "key", "value", ranks
    )
    sorted_groups = {key: sorted(values) for key, values in groups.items()}
    assert collect_sorted_tuples(result_df) == sorted(
        (key, v[0], v[(len(v) - 1) // 2], v[-1]) for key, v in sorted_groups.items()
    )


def test_pair_counts_are_exact_across_tiles(spark, any_size):
    rng = random.Random(2)
    names = [f"n{i}" for i in range(4 * TILE_LENGTH)]
    lengths = [0, 1, 2, TILE_LENGTH, TILE_LENGTH + 1, 3 * TILE_LENGTH + 5]
    rows = [
        (
            f"d{rng.randrange(20)}",
            *(rng.sample(names, rng.choice(lengths)) for _ in "lr"),
        )
        for _ in range(25)
    ]
    rows += [
        *rows[:3],
        ("copy", *rows[4][1:]),
        ("other copy", *rows[4][1:]),
        ("nulls", None, None),
    ]
    records_df = spark.createDataFrame(
        rows, "doc_id string, left array<string>, right array<string>"
    )

    def count_expected_pairs(make_pairs):
        doc_pairs = {
            (doc_id, pair)
            for doc_id, left, right in rows
            for pair in make_pairs(sorted(left or []), right or [])
        }
        counts = Counter(pair for _, pair in doc_pairs)
        return sorted(
            ((*pair, count) for pair, count in counts.items() if count > 1), key=repr
        )

    assert collect_sorted_tuples(
        find_recurring_pairs(records_df, F.col("left"))
    ) == count_expected_pairs(lambda left, _: combinations(left, 2))
    assert collect_sorted_tuples(
        find_recurring_pairs(records_df, F.col("left"), F.col("right"))
    ) == count_expected_pairs(product)


def test_single_document_names_are_pruned_before_pairing(spark):
    single_doc_names = F.expr("transform(sequence(1, 100000), n -> concat(doc_id, n))")
    rows = [("roll call", ["a", "b"]), ("roll call", ["c"]), ("other", ["a", "b", "c"])]
    names = F.when(
        F.col("doc_id") == "roll call", F.concat("known", single_doc_names)
    ).otherwise(F.col("known"))
    records_df = spark.createDataFrame(rows, "doc_id string, known array<string>")
    assert collect_sorted_tuples(find_recurring_pairs(records_df, names)) == [
        ("a", "b", 2)
    ]
    assert (
        len(collect_sorted_tuples(find_recurring_pairs(records_df, names, names)))
        == 2 * 2 + 1
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{i:04d}" for i in range(700)]
    leaves = [f"s{i}" for i in range(300)]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(
            spark.createDataFrame(edges, "first string, second string")
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"x", "y"},
        {"hub", *leaves},
        set(chain),
    ]


def test_breadth_first_search_traverses_entire_chain(spark):
    chain = [f"n{i}" for i in range(36)]
    edges = [(*pair, 1) for pair in [*pairwise(chain), ("far", "away")]]
    visited_df = breadth_first_search(spark.createDataFrame(edges, EDGE_SCHEMA), "n0")
    assert set(collect_sorted_tuples(visited_df)) == set(
        zip(chain, range(36), [None, *chain], strict=False)
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 2), (0, 2, 5), (0, 3, 2), (2, 3, 9), (4, 5, 3)]
    weights = np.zeros((6, 6))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    ranks = np.full(6, 1 / 6)
    for _ in range(7):
        ranks = 0.2 / 6 + 0.8 * weights @ (ranks / weights.sum(axis=1))
    edges_df = spark.createDataFrame(
        [(str(a), str(b), w) for a, b, w in edges], EDGE_SCHEMA
    )
    assert [
        rank for _, _, rank in collect_sorted_tuples(page_rank(edges_df, 7, 0.8))
    ] == pytest.approx(list(ranks))


@pytest.mark.parametrize(
    ("size", "tolerance"), [(0, 0), (1, 0), (3, 0), (160, 0), (160, 0.04)]
)
def test_nearest_neighbours_match_brute_force_within_tolerance(spark, size, tolerance):
    rng = np.random.default_rng(3)
    term_probs = rng.dirichlet([0.1] * 40, 6)
    matrix = np.array(
        [
            rng.multinomial(rng.choice([3, 30, 900]), term_probs[row % 6])
            for row in range(size)
        ],
        float,
    )
    matrix = matrix.reshape(size, 40)
    matrix[::3] = matrix[:1]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [
        (str(key), [f"t{i}" for i in np.flatnonzero(v)], v[v > 0].tolist())
        for key, v in enumerate(matrix)
    ]
    vectors_df = spark.createDataFrame(
        rows, "key string, terms array<string>, weights array<double>"
    )

    results = collect_sorted_tuples(
        nearest_neighbours(vectors_df, 5, tolerance, block_size=8)
    )

    exact_similarities = matrix @ matrix.T
    np.fill_diagonal(exact_similarities, -1)
    assert (
        len(results) == len({match[:2] for match in results}) == size * min(5, size - 1)
    )
    for key, neighbour, similarity, rank_no in results:
        assert similarity == pytest.approx(exact_similarities[int(key), int(neighbour)])
        assert (
            similarity
            >= np.sort(exact_similarities[int(key)])[-rank_no] - tolerance - 1e-7
        )


def test_nearest_neighbours_dot_product_count_is_subquadratic(spark):
    def count_dot_products(size):
        rng = np.random.default_rng(4)
        term_probs = rng.dirichlet([0.01] * 600, size // 50)
        lengths = (rng.choice([20, 60, 400]) for _ in range(size))
        counts = np.array(
            [
                rng.multinomial(length, term_probs[row % len(term_probs)])
                for row, length in enumerate(lengths)
            ]
        )
        matrix = counts / np.linalg.norm(counts, axis=1, keepdims=True)
        rows = [
            (str(key), [f"t{i}" for i in np.flatnonzero(v)], v[v > 0].tolist())
            for key, v in enumerate(matrix)
        ]
        vectors_df = spark.createDataFrame(
            rows, "key string, terms array<string>, weights array<double>"
        )
        counter = spark.sparkContext.accumulator(0)
        sorted_similarities = np.sort(matrix @ matrix.T)
        for key, _, similarity, rank_no in collect_sorted_tuples(
            nearest_neighbours(vectors_df, 5, 0.04, 32, counter)
        ):
            assert (
                similarity >= sorted_similarities[int(key), -1 - rank_no] - 0.04 - 1e-7
            )
        return counter.value

    assert count_dot_products(2000) < min(8 * count_dot_products(500), 0.1 * 2000**2)
