import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgraph.llm.jaccard import drop_near_duplicates, jaccard_classes
from newsgraph.llm.queries import jaccard_join
from newsgraph.llm.queries_sql import JACCARD_CLASSES_SQL
from newsgraph.llm.shingles import Similarity, overlaps, compute_shingle_sets
from newsgraph.llm.signatures import (
    choose_size_boundary,
    profile_sets,
    find_shared_signatures,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_agrees_with_sql,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, spark_settings, collect_sorted_tuples


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_jaccard(rows, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]

    def is_similar(left, right):
        return left and 100 * len(left & right) >= similarity.percent * len(
            left | right
        )

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for member in component:
            component += set(neighbors[member]) - set(component)
        component_doc_ids = [
            rows[member][0] for member in component if rows[member][0] is not None
        ]
        results.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(component_doc_ids, default=None),
                len(neighbors[i]),
            )
        )
    return sorted(results, key=repr)


def make_near_duplicates():
    """Generate near-duplicate (doc_id, text) rows.

    Includes chain- and star-shaped clusters of edited texts of varying lengths,
    one large cluster, and texts dominated by a shared passage.
    """
    rng, texts = random.Random(3), []
    for num_words, num_variants in [
        *((num_words, 6) for num_words in (1, 2, 3, 5, 8, 12, 18, 25, 40, 90, 300)),
        (80, 90),
    ]:
        cluster = [words(rng, num_words)]
        for _ in range(num_variants):
            variant = list(rng.choice([cluster[0], cluster[-1]]))
            edit_pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[edit_pos : edit_pos + rng.randrange(2)] = words(
                rng, rng.randrange(2)
            )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    passage = words(rng, 60)
    texts += [" ".join(passage + words(rng, rng.randrange(40))) for _ in range(40)]
    texts += [
        "Né  CASE\tAnd\x0bSPACE",
        "né case and space",
        "nÉ case and space",
        "né case\xa0and space",
    ]
    return [
        *zip(rng.sample(range(900), len(texts)), texts, strict=True),
        (None, texts[-1]),
        *make_edge_case_documents(),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉ \n\x0c\x1c", max_size=24), min_size=2, max_size=2),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, shingle_size):
    left, right = (shingles(text, shingle_size) for text in texts)
    hashed_sets = compute_shingle_sets(pa.array(texts), shingle_size)
    assert [len(hashes) for hashes in hashed_sets] == [len(left), len(right)]
    assert overlaps(hashed_sets, slice(1), slice(1, 2)) == len(left & right)


@pytest.mark.parametrize(
    ("similarity", "boundary", "block_seats"),
    [
        (Similarity(4, 85), None, 1000),
        (Similarity(), 22, 7),
        (Similarity(1, 50), 1, 20),
    ],
)
def test_jaccard_classes_match_brute_force(spark, similarity, boundary, block_seats):
    rows = make_near_duplicates()
    result_df = jaccard_classes(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        similarity,
        boundary,
        block_seats,
    )
    assert collect_sorted_tuples(result_df) == brute_force_jaccard(rows, similarity)


def test_jaccard_join_matches_sql_on_sample_data(spark, sample_dir):
    assert_agrees_with_sql(
        jaccard_join(spark, sample_dir), JACCARD_CLASSES_SQL, sample_dir
    )


def test_size_boundary_increases_with_contested_count(spark):
    def compute_boundary(contested):
        profiles_df = table(
            spark,
            "size bigint, contested bigint",
            [(size, contested) for size in range(1, 400)],
        )
        return choose_size_boundary(profiles_df, Similarity())

    assert 1 <= compute_boundary(0) < compute_boundary(5) < 400


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(random.Random(4), 50))
    rows = [
        (7, f"{text} more"),
        (3, text),
        (3, text),
        (None, text),
        (5, "other"),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row["doc_id"] for row in collect_dicts(deduplicated_df)
    ) == [3, 5, 8, 9, 10]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(jaccard_classes(table(spark, DOCUMENT_SCHEMA, []))) == []


def test_shared_passage_across_batches_does_not_generate_candidates(spark):
    rng = random.Random(8)
    similarity = Similarity(4, 85)
    passage = words(rng, 60)
    rows = [(doc_id, " ".join(words(rng, 240) + passage)) for doc_id in range(40)]
    docs_df = table(spark, DOCUMENT_SCHEMA, [*rows, (40, f"{rows[0][1]} more")])
    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        profiles_df = profile_sets(docs_df, similarity)
        shared_signatures_df = find_shared_signatures(
            docs_df, profiles_df, similarity, 1
        )
    assert collect_sorted_tuples(
        profiles_df.join(shared_signatures_df, "set_id", "semi").select("doc_id")
    ) == [(0,), (40,)]


def test_finds_all_near_duplicates_across_batches(spark):
    rows = make_near_duplicates()
    similarity = Similarity(2, 70)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        assert collect_sorted_tuples(
            jaccard_classes(table(spark, DOCUMENT_SCHEMA, rows), similarity, 1)
        ) == brute_force_jaccard(rows, similarity)
