"""Tests for toxicity scoring. Synthetic nonsense words stand in for toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from newsgraph.llm.queries import toxicity_scores
from newsgraph.llm.sentences import Sentences
from newsgraph.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_splits_sentences_on_punctuation_and_line_breaks():
    texts = ["One 3.5 m. Two?! 😀 Three\nfour", "", "...", "漢字。かな"]
    sentences = Sentences(pa.array(texts))
    sentence_texts = [
        texts[row_idx][start:end]
        for row_idx, start, end in zip(
            sentences.text_of, sentences.starts, sentences.ends, strict=True
        )
    ]
    assert sentence_texts == ["One 3.5 m.", "Two?", "Three", "four", "漢字。", "かな"]


def test_model_learns_toxic_sentences_from_document_labels(spark):
    rng = random.Random(14)
    rows = []
    toxic_sentences = {}
    for doc_id in range(500):
        stem = rng.choice(["zwyx", "QUARZ"])
        toxic_sentences[doc_id] = [
            " ".join([*words(rng, 3), stem + words(rng, 1)[0]]) + "!"
        ] * (doc_id % 5 == 0)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng, 3000 if doc_id == 495 else 6),
                        *toxic_sentences[doc_id],
                        generate_text(rng, 6),
                    ]
                ),
            )
        )
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + make_edge_case_documents())
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, len(toxic_sentences[doc_id])) for doc_id in range(400)]
        + [(9000, 1), (9001, None)],
    )

    scored_rows = collect_dicts(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df, max_texts=350))
    )

    assert len(scored_rows) == docs_df.count()
    for row in scored_rows:
        expected = toxic_sentences.get(row["doc_id"], [])
        assert [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ] == expected
        assert row["predicted"] == len(expected) and (row["text"] or row["score"] == 0)


def test_model_is_accurate_on_held_out_samples(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored_rows = collect_dicts(toxicity_scores(spark, sample_dir))
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.95
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 1)]])
def test_predicts_non_toxic_without_usable_positive_examples(spark, labels):
    docs_df = table(spark, DOCUMENT_SCHEMA, [(1, "Some words. " * 5000), (2, None)])
    model = fit_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert (
        collect_sorted_tuples(
            score_toxicity(docs_df, model).select("predicted", "offending")
        )
        == [(0, [])] * 2
    )
    assert collect_dicts(score_toxicity(docs_df.limit(0), model)) == []
