import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgraph.llm.batches import to_byte_buffer, rebatch_by_key
from newsgraph.llm.prefix_free import sort_suffixes
from newsgraph.llm.queries import suffix_array_dedup
from newsgraph.llm.recurring import with_deterministic_order
from newsgraph.llm.repeats import remove_repeats, drop_repeated_passages
from newsgraph.llm.stretches import find_stretches
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import (
    get_physical_plan,
    collect_dicts,
    spark_settings,
    collect_stage_metrics,
    collect_sorted_tuples,
)


def brute_force_remove_repeats(rows, length):
    """Return the retained bytes and removed spans for each distinct (doc_id, text) pair."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                duplicate_mask[start : start + length] = b"x" * length
            seen_windows.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results[doc_id, text] = (
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
            spans,
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.binary(min_size=1, max_size=40), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), min_size=1),
)
def test_prefix_free_parsing_builds_correct_suffix_array(phrases, choices):
    text = b"".join(phrases[choice % len(phrases)] for choice in choices) * 3
    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), np.arange(len(text)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("length", [2, 9, 100])
def test_stretches_cover_each_window_once_with_consistent_anchors(length):
    long_text = generate_text(random.Random(1), 1200).encode()
    texts = [b"", long_text, b"a" * 999, b"short", long_text[7:], b"", b"ab" * 200, b""]
    anchor_by_window, covered_windows = {}, []
    for row_idx, start, num_windows, anchor, _ in zip(
        *find_stretches(*to_byte_buffer(pa.array(texts)), length), strict=True
    ):
        for offset in range(start, start + num_windows):
            assert (
                anchor_by_window.setdefault(
                    texts[row_idx][offset : offset + length], anchor
                )
                == anchor
            )
            covered_windows.append((row_idx, offset))
    assert covered_windows == [
        (row_idx, offset)
        for row_idx, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize(
    "texts", [[b""], [b"x" * 30], [b"x" * 99], [b"x" * 60, b"y" * 60]]
)
def test_texts_shorter_than_window_have_no_stretches(texts):
    assert len(find_stretches(*to_byte_buffer(pa.array(texts)), 100).row) == 0


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 6), st.integers(1, 20))
def test_rebatching_never_splits_a_key_across_batches(
    keys, rows_per_batch, target_size
):
    arrow_table = pa.table({"key": sorted(keys), "text": ["abc"] * len(keys)})
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            arrow_table.to_batches(rows_per_batch), "key", "text", target_size
        )
    ]
    assert sum(keys_by_batch, []) == sorted(keys) and sum(
        len(set(batch_keys)) for batch_keys in keys_by_batch
    ) == len(set(keys))


@pytest.mark.parametrize(("length", "crowd"), [(100, 2000), (100, 3), (12, 40)])
def test_remove_repeats_matches_brute_force(spark, length, crowd):
    rng = random.Random(2)
    passage = generate_text(rng, 8)
    window = "".join(rng.choices("0123456789", k=length))
    texts = [
        f"{generate_text(rng, 2)}{passage[rng.randrange(200) :][: rng.randrange(400)]}{generate_text(rng, 1)}"
        for _ in range(60)
    ]
    texts += [
        window,
        f"<{window}>",
        f"[{window[:-1]}]",
        window[:40],
        window[40:],
        "z" * (length + 1),
        "né " * 900,
        passage * 2,
    ]
    rows = list(zip(rng.sample(range(-20, 900), len(texts)), texts, strict=True))
    rows += make_edge_case_documents() if length == 100 else [(None, passage)]
    expected_by_doc = brute_force_remove_repeats(rows, length)

    result_df = remove_repeats(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        length,
        crowd=crowd,
    )

    expected_rows = [
        (doc_id, len((text or "").encode()), *expected_by_doc[doc_id, text], "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_bytes", "kept", "removed", "bytes")
    ) == sorted(expected_rows, key=repr)


def test_suffix_array_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = []
    for (doc_id, text), (retained_bytes, spans) in brute_force_remove_repeats(
        rows, 100
    ).items():
        num_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
                spans,
            )
        )
    assert collect_sorted_tuples(suffix_array_dedup(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def test_drop_repeated_passages_preserves_utf8_boundaries_and_columns(spark):
    rows = [
        (1, "ä0123456789é"),
        (2, "<Ĥ0123456789è>"),
        (3, "0123456789"),
        (4, ""),
        (5, None),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    deduplicated_df = drop_repeated_passages(docs_df, 10)
    assert deduplicated_df.columns == docs_df.columns
    assert dict(collect_sorted_tuples(deduplicated_df.select("doc_id", "text"))) == {
        1: rows[0][1],
        2: "<>",
        4: "",
        5: None,
    }


def test_physical_plan_scans_documents_once(spark, sample_dir):
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_physical_plan(
            drop_repeated_passages(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            )
        )
    assert plan.count("documents.parquet") == 1


def test_row_order_is_deterministic_for_task_retries(spark):
    rows = make_edge_case_documents()
    forward_result, reversed_result = (
        collect_dicts(
            with_deterministic_order(
                table(spark, DOCUMENT_SCHEMA, input_rows).coalesce(1)
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeats(table(spark, DOCUMENT_SCHEMA, []))) == []


def measure_max_shuffle_records(spark, rows, crowd):
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in brute_force_remove_repeats(rows, 100).items()
    ]

    def deduplicate_and_verify():
        result_df = remove_repeats(table(spark, DOCUMENT_SCHEMA, rows), crowd=crowd)
        assert collect_sorted_tuples(
            result_df.select("doc_id", "kept", "removed")
        ) == sorted(expected, key=repr)

    stages = collect_stage_metrics(spark, deduplicate_and_verify)
    return max(stage.shuffleWriteRecords() for stage in stages)


def test_windows_overlapping_shared_line_are_not_shuffled_individually(spark):
    rng = random.Random(7)
    shared_line = rng.randbytes(40).hex()
    rows = [
        (doc_id, f"{rng.randbytes(25).hex()}{shared_line}{rng.randbytes(25).hex()}")
        for doc_id in range(400)
    ]
    num_windows = sum(len(text) - 99 for _, text in rows)
    assert measure_max_shuffle_records(spark, rows, crowd=20) < num_windows / 6
