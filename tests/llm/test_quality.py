"""Tests for quality scoring. The low-quality texts defined here are synthetic."""

import random
import zlib

import numpy as np
import pytest

from newsgraph.llm.corpus import labelled_texts
from newsgraph.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality,
    score_quality,
)
from newsgraph.llm.queries import quality_scores, training_labels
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

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(
        np.zeros(3), np.full(3, 0.5), 20_000, width=4, seed=0
    )(points)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert features @ features.T == pytest.approx(np.exp(-(distances**2) / 8), abs=0.03)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    _, curve = fit_isotonic_curve(
        np.arange(5), np.array([0, 0.6, 0.8, 0.2, 1]), np.array([1, 1, 1, 2, 1])
    )
    assert curve == pytest.approx([0, 0.45, 0.45, 0.45, 1])


def test_model_is_accurate_on_held_out_samples(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored_rows = collect_dicts(quality_scores(spark, sample_dir))
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )
    training_ids = {
        row["doc_id"] for row in collect_dicts(training_labels(spark, sample_dir))
    }
    assert training_ids == labels.keys() - {row["doc_id"] for row in held_out}


def test_filters_unseen_low_quality_texts_and_scores_edge_cases(spark):
    rng = random.Random(7)
    text_generators = [
        lambda: generate_text(rng, 12),
        lambda: " | ".join(words(rng, 80)),
        lambda: f"{words(rng, 1)[0]} " * 90,
    ]
    rows = [(doc_id, text_generators[doc_id % 3]()) for doc_id in range(240)]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + make_edge_case_documents())
    )
    model = fit_quality_model(
        docs_df,
        table(
            spark,
            LABEL_SCHEMA,
            [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)],
        ),
    )

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {
        row["doc_id"]
        for row in collect_dicts(filtered_df.filter("doc_id < 240 AND score = 'mine'"))
    } == {*range(0, 240, 3)}
    scores = collect_sorted_tuples(
        score_quality(docs_df, model).select("text", "score")
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_null_and_conflicting_labels_are_ignored(spark):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (3, None), (4, None), (None, 1)],
    )
    assert collect_sorted_tuples(labelled_texts(docs_df, labels_df, "quality")) == [
        ("", 0),
        ("a", 1),
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(1, "Some words."), (2, None), (3, "x" * 999)]
    )
    model = fit_quality_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert (
        collect_sorted_tuples(score_quality(docs_df, model).select("score"))
        == [(score,)] * 3
    )
    assert collect_dicts(score_quality(docs_df.limit(0), model)) == []
