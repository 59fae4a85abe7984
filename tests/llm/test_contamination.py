"""Tests for benchmark contamination detection. The benchmark items in this module are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from newsgraph.llm.contamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from newsgraph.llm.queries import benchmark_contamination
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(text, items, rule=OverlapRule()):
    """Find overlaps between ``text`` and ``items`` by checking every window of every alignment that shares a word."""
    doc_words = re.findall(r"[^\W_]+", (text or "").lower())
    positions = defaultdict(list)
    overlaps = []
    for doc_pos, word in enumerate(doc_words):
        positions[word].append(doc_pos)
    for item_id, item_text in set(items):
        item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
        window_size, max_mismatches = (
            (rule.window, rule.substitutions)
            if len(item_words) >= rule.window
            else (len(item_words), 0)
        )
        offsets = {
            doc_pos - i
            for i, word in enumerate(item_words)
            for doc_pos in positions[word]
            if len(item_words) >= rule.min_words
        }
        for offset in offsets:
            span = range(max(-offset, 0), min(len(item_words), len(doc_words) - offset))
            mismatches = [item_words[i] != doc_words[i + offset] for i in span]
            if starts := [
                i
                for i in range(len(span) - window_size + 1)
                if sum(mismatches[i : i + window_size]) <= max_mismatches
            ]:
                item_start = span[starts[0]]
                overlap_mismatches = mismatches[starts[0] : starts[-1] + window_size]
                overlaps.append(
                    (
                        item_id,
                        item_start + offset,
                        item_start,
                        len(overlap_mismatches),
                        sum(overlap_mismatches),
                    )
                )
    return sorted(overlaps, key=repr)


def make_contaminated_corpus():
    rng = random.Random(9)
    items = [words(rng, size) for size in (3, 7, 8, 12, 13, 14, 20, 45, 120)]
    texts = []
    for _ in range(400):
        item = rng.choice(items)
        passage = item[rng.choice([0, rng.randrange(len(item))]) :][
            : rng.choice([12, 13, 15, 200])
        ]
        for i in rng.choices(
            range(len(passage)), k=rng.choice([0, 1, 2, 3, len(passage) // 5])
        ):
            passage[i] = "other"
        doc_words = [
            *words(rng, rng.randrange(3)),
            *passage,
            *words(rng, rng.randrange(3)),
        ]
        texts.append(
            rng.choice([str, str.upper])(rng.choice([" ", ",\n"]).join(doc_words))
        )
    item_rows = [
        *enumerate(map(" ".join, items)),
        (None, " ".join(items[6])),
        (20, None),
        (21, "la " * 15),
    ]
    return [
        *enumerate(texts),
        (None, item_rows[7][1]),
        (500, "La! " * 30),
        (500, "La! " * 30),
    ], item_rows + item_rows[7:8]


def test_overlaps_match_brute_force(spark, any_size):
    rows, items = make_contaminated_corpus()
    rows += make_edge_case_documents()
    result_df = find_contamination(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        with_conflicting_columns(table(spark, ITEM_SCHEMA, items)),
    )
    actual = [
        (*row[:2], sorted((tuple(overlap.values()) for overlap in row[2]), key=repr))
        for row in collect_sorted_tuples(result_df)
    ]
    expected = [
        (doc_id, bool(overlaps := brute_force_overlaps(text, items)), overlaps)
        for doc_id, text in rows
    ]
    assert (
        sorted(actual, key=repr) == sorted(expected, key=repr)
        and 50 < sum(row[1] for row in expected) < 350
    )


def test_flags_verbatim_leaks_in_samples_without_false_positives(spark, sample_dir):
    items = [tuple(row.values()) for row in read_sample_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_dicts(benchmark_contamination(spark, sample_dir))
        if row["contaminated"]
    }
    assert (
        set()
        < {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for _, item in items)
        }
        <= flagged_ids
    )
    assert all(brute_force_overlaps(texts[doc_id], items) for doc_id in flagged_ids)


def test_drop_contaminated_preserves_clean_documents(spark):
    item_text = " ".join(words(random.Random(10), 20))
    rows = [
        (1, f"See: {item_text}."),
        (1, "clean"),
        (None, item_text),
        (2, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    clean_df = drop_contaminated(docs_df, table(spark, ITEM_SCHEMA, [(0, item_text)]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_empty_inputs_produce_no_overlaps(spark):
    rows = [(1, "word " * 20)]
    assert collect_sorted_tuples(
        find_contamination(
            table(spark, DOCUMENT_SCHEMA, rows), table(spark, ITEM_SCHEMA, [])
        )
    ) == [(1, False, [])]
    assert (
        collect_sorted_tuples(
            find_contamination(
                table(spark, DOCUMENT_SCHEMA, []), table(spark, ITEM_SCHEMA, rows)
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "options", [{"masks": ("111111",)}, {"substitutions": 3}, {"min_words": 6}]
)
def test_rejects_masks_that_could_miss_overlaps(options):
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(**options)


def test_very_long_documents_and_items_are_compared_in_linear_time(spark):
    rng = random.Random(17)
    short_text, long_text = (" ".join(words(rng, size)) for size in (20, 100_000))
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, f"{short_text} " * 10_000), (2, f"Before. {long_text}")],
    )
    result_df = find_contamination(
        docs_df, table(spark, ITEM_SCHEMA, [(1, short_text), (2, long_text)])
    )
    overlap_stats_df = result_df.selectExpr(
        "doc_id", "size(`overlaps`)", "array_max(`overlaps`.n_words)"
    )
    assert collect_sorted_tuples(overlap_stats_df) == [(1, 10_000, 20), (2, 1, 100_000)]
