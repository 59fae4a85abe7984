import random

import pytest

from newsgraph.llm.merkle import compare_versions, fingerprint_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts

VERSION_PAIR_SCHEMA = "old string, new string"


def extract_changed_text(row):
    versions = ((row["old"], row["removed"]), (row["new"], row["added"]))
    return [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in versions
    ]


def test_fingerprints_match_if_and_only_if_texts_match(spark):
    rng = random.Random(5)
    short_texts = [
        "".join(rng.choices("a. \n", k=rng.randrange(7))) for _ in range(2000)
    ]
    rows = list(
        enumerate(short_texts + [text for _, text in make_edge_case_documents()])
    )
    results = collect_dicts(
        fingerprint_documents(
            with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
        )
    )
    pairs = {(rows[row["doc_id"]][1] or "", row["fingerprint"]) for row in results}
    assert len(results) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        {fingerprint for _, fingerprint in pairs}
    )
    for row in results:
        assert sum(row["tree"]["sentence_ends"][-1:]) == len(
            rows[row["doc_id"]][1] or ""
        )


def test_compare_versions_reports_changed_spans_and_similarity(spark):
    rng = random.Random(6)
    prefix = generate_text(rng, 300) + " "
    suffix = generate_text(rng, 300)
    cases = {
        (f"{prefix}Old 😀 one. {suffix}", f"{prefix}New one! {suffix}"): [
            ["Old 😀 one. "],
            ["New one! "],
        ],
        (prefix + suffix, f"Title\n\n{prefix}Extra.\nLines.\n{suffix}"): [
            [],
            ["Title\n\n", "Extra.\nLines.\n"],
        ],
        ("Same. Same. Same. ", "Same. "): [["Same. Same. "], []],
        ("One.\nTwo.\n", "Two.\nOne.\n"): [[], []],
        (None, "All new"): [[], ["All new"]],
        (None, ""): [[], []],
    }
    for row in collect_dicts(
        compare_versions(
            with_conflicting_columns(table(spark, VERSION_PAIR_SCHEMA, cases)),
            "old",
            "new",
        )
    ):
        old = row["old"] or ""
        new = row["new"]
        expected = cases[row["old"], row["new"]]
        assert extract_changed_text(row) == expected and (
            row["old_fingerprint"] == row["new_fingerprint"]
        ) == (old == new)
        assert row["likeness"] == pytest.approx(
            1 - len("".join(sum(expected, []))) / max(len(old + new), 1)
        )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_every_row_gets_a_fingerprint(spark, rows):
    results = collect_dicts(fingerprint_documents(table(spark, DOCUMENT_SCHEMA, rows)))
    assert [len(row["fingerprint"]) for row in results] == [32] * len(rows)
