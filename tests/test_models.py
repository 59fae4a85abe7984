import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from newsgraph.models.outlets import cluster_sources, similar_sources
from newsgraph.models.scoring import TRAIN_BEFORE, predict_tone, tag_hazard_articles
from newsgraph.models.topics import discover_topics
from newsgraph.operators import mixtures
from newsgraph.operators.materialise import materialise
from newsgraph.sources.tables import read_articles
from newsgraph.sources.versioned import read_published
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    spark_settings,
    collect_stage_metrics,
    make_input_tables,
    collect_sorted_tuples,
    utc,
)

VALID_TONE_FILTER = (
    "tone.tone BETWEEN -100 AND 100 AND tone.word_count > 0 AND len(scores) > 0"
)
HAS_THEMES_FILTER = "len(themes_v1) > 0 AND len(scores) > 0"
HOLDOUT_FILTER = f"published_at >= TIMESTAMPTZ '{TRAIN_BEFORE}'"


def query_scalar(sql, data_dir):
    return run_sql(sql, data_dir)[0][0].as_py()


def brute_force_profiles(data_dir):
    themes_by_source = defaultdict(list)
    for row in run_sql(
        "SELECT source_name, themes_v1 FROM articles WHERE source_name <> ''", data_dir
    ).to_pylist():
        if themes := set(filter(None, row["themes_v1"] or [])):
            themes_by_source[row["source_name"]].append(themes)
    vocabulary = sorted(
        {
            theme
            for theme_sets in themes_by_source.values()
            for themes in theme_sets
            for theme in themes
        }
    )
    profiles = {}
    for source, theme_sets in themes_by_source.items():
        if len(theme_sets) >= 5:
            counts = np.array(
                [sum(theme in themes for themes in theme_sets) for theme in vocabulary]
            )
            profiles[source] = counts / np.linalg.norm(counts)
    return profiles, {source: len(themes_by_source[source]) for source in profiles}


def test_similar_sources_approximate_brute_force(spark, data_dir):
    profiles, _ = brute_force_profiles(data_dir)
    results = collect_sorted_tuples(similar_sources(spark, data_dir))
    assert Counter(row[0] for row in results) == dict.fromkeys(profiles, 5)
    for source, rank_no, neighbour, similarity in results:
        expected = {
            other: profiles[source] @ profile
            for other, profile in profiles.items()
            if other != source
        }
        assert similarity == pytest.approx(expected[neighbour])
        assert similarity >= sorted(expected.values())[-rank_no] - 0.05


def test_clusters_have_exact_centroid_distances_and_explain_variance(spark, data_dir):
    profiles, record_counts = brute_force_profiles(data_dir)
    results = collect_sorted_tuples(cluster_sources(spark, data_dir))
    assert sorted(row[:2] for row in results) == sorted(record_counts.items())
    for source, _, cluster_no, distance in results:
        centroid = np.mean(
            [profiles[row[0]] for row in results if row[2] == cluster_no], axis=0
        )
        assert 0 <= cluster_no < 12 and distance == pytest.approx(
            np.linalg.norm(profiles[source] - centroid), abs=1e-6
        )
    if len(profiles) >= 100:
        assert (
            sum(row[3] ** 2 for row in results)
            <= 0.8 * len(profiles) * np.var(list(profiles.values()), axis=0).sum()
        )


def test_tone_model_outperforms_mean_baseline(spark, sample_dir):
    actual, predicted = np.array(
        collect_sorted_tuples(
            predict_tone(spark, sample_dir).drop("record_id", "doc_id")
        )
    ).T
    train_mean = query_scalar(
        f"SELECT avg(tone.tone) FROM articles WHERE {VALID_TONE_FILTER} AND NOT {HOLDOUT_FILTER}",
        sample_dir,
    )
    assert np.linalg.norm(actual - predicted) <= 0.5 * np.linalg.norm(
        actual - train_mean
    )


@pytest.mark.parametrize(
    ("sample", "area_under_curve"), [("sf0.01", 0.75), ("sf0.1", 0.85)]
)
def test_hazard_classifier_meets_minimum_auc(spark, samples, sample, area_under_curve):
    data_dir = os.path.join(samples, sample)
    predictions = collect_sorted_tuples(
        tag_hazard_articles(spark, data_dir).drop("record_id", "doc_id")
    )
    positives, negatives = (
        np.array([score for label, score in predictions if label is target])
        for target in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= area_under_curve


@pytest.mark.parametrize(
    ("job", "eligible", "limits"),
    [
        (predict_tone, VALID_TONE_FILTER, (-100, 100)),
        (tag_hazard_articles, HAS_THEMES_FILTER, (0, 1)),
    ],
)
def test_all_holdout_articles_are_scored_without_label_leakage(
    spark, odd_dir, job, eligible, limits
):
    def collect_predictions(tables):
        return [[list(row.values())[-1]] for row in collect_dicts(job(spark, tables))]

    is_holdout = F.col("published_at") >= TRAIN_BEFORE
    altered_labels = {
        "tone": F.when(
            is_holdout, F.col("tone").withField("tone", -F.col("tone.tone"))
        ).otherwise(F.col("tone")),
        "themes_v1": F.when(
            is_holdout, F.expr("transform(themes_v1, t -> 'HAZARD_X')")
        ).otherwise(F.col("themes_v1")),
    }
    predictions = collect_predictions(odd_dir)
    assert (
        len(predictions)
        == query_scalar(
            f"SELECT count(*) FROM articles WHERE {eligible} AND {HOLDOUT_FILTER}",
            odd_dir,
        )
        > 0
    )
    assert all(limits[0] <= prediction <= limits[1] for (prediction,) in predictions)
    assert_same_rows(
        collect_predictions(
            {"articles": read_articles(spark, odd_dir).withColumns(altered_labels)}
        ),
        predictions,
    )


@pytest.mark.parametrize(("past_records", "tone"), [(0, 0.0), (2, 4.0)])
def test_models_predict_baseline_for_empty_or_constant_training_data(
    spark, past_records, tone
):
    record = {
        "tone": {"tone": 4, "word_count": 9},
        "themes_v1": ["TRADE"],
        "scores": [{"dim_id": "c1", "score": 1}],
    }
    timestamps = [utc(2024, 3, 1)] * past_records + [TRAIN_BEFORE]
    tables = make_input_tables(
        spark,
        articles=[{**record, "published_at": timestamp} for timestamp in timestamps],
    )
    assert collect_sorted_tuples(
        predict_tone(spark, tables).select("predicted_tone")
    ) == [(tone,)]
    assert collect_sorted_tuples(
        tag_hazard_articles(spark, tables).select("hazard_score")
    ) == [(0.5,)]


def test_synthetic_topics_are_recovered(spark, tmp_path):
    rng = random.Random(5)
    subject_terms = {
        subject: [f"{subject}_{i}" for i in range(10)]
        for subject in ("FLOOD", "TRADE", "VOTE")
    }
    rows = [
        {"doc_id": subject, "themes_v1": rng.sample(subject_terms[subject], 6)}
        for subject in list(subject_terms) * 60
    ]
    results = collect_dicts(
        discover_topics(
            spark, make_input_tables(spark, articles=rows), str(tmp_path), topics=3
        )
    )
    assert len(results) == len(rows)
    for row in results:
        assert set(row["topic_terms"]) <= set(subject_terms[row["doc_id"]])
        assert row["topic_shares"][row["main_topic"]] > 0.7
    term_weights = sorted(
        collect_sorted_tuples(read_published(spark, str(tmp_path))),
        key=lambda row: -row[2],
    )
    top_terms_by_topic = [
        [row for row in term_weights if row[0] == topic_no][:10]
        for topic_no in range(3)
    ]
    assert sorted(
        sorted(term for _, term, _ in topic) for topic in top_terms_by_topic
    ) == sorted(subject_terms.values())
    assert all(
        sum(weight for _, _, weight in topic) > 0.9 for topic in top_terms_by_topic
    )


def test_large_vocabulary_is_not_truncated(spark, tmp_path):
    rows = [
        {"themes_v1": [f"T{article_no}_{term_no}" for term_no in range(40)]}
        for article_no in range(300)
    ]
    topics_df = discover_topics(
        spark,
        make_input_tables(spark, articles=rows),
        str(tmp_path),
        topics=2,
        passes=1,
    )
    assert topics_df.filter("main_topic IS NOT NULL").count() == 300
    assert (
        read_published(spark, str(tmp_path)).select("term").distinct().count() == 12_000
    )


def test_models_learn_signal_across_many_repeated_dimensions(spark):
    rng, rows = random.Random(6), []
    for i in range(3000):
        dimensions = rng.choices(range(150), k=30)
        signal = sum(1 if dimension % 2 else -1 for dimension in dimensions)
        labels = {
            "tone": {"tone": signal, "word_count": 100},
            "themes_v1": ["HAZARD_X" if signal > 0 else "TRADE"],
        }
        scores = [{"dim_id": f"c{dimension}", "score": 1} for dimension in dimensions]
        rows.append(
            {
                **labels,
                "scores": scores,
                "published_at": utc(2024, 3, 1) if i % 6 else TRAIN_BEFORE,
            }
        )
    tables = make_input_tables(spark, articles=rows)
    actual, predicted = np.array(
        collect_sorted_tuples(predict_tone(spark, tables).drop("record_id", "doc_id"))
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.25 * np.linalg.norm(actual)
    hazard_predictions = collect_dicts(tag_hazard_articles(spark, tables))
    assert (
        np.mean(
            [
                row["is_hazard"] == (row["hazard_score"] > 0.5)
                for row in hazard_predictions
            ]
        )
        > 0.8
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_topic_distribution_sums_to_one_for_every_article(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = collect_dicts(
        discover_topics(spark, data_dir, topics=4, slots=5, passes=3)
    )
    assert len(results) == query_scalar("SELECT count(*) FROM articles", data_dir)
    assert all(
        len(row["topic_shares"]) == 4 and math.isclose(sum(row["topic_shares"]), 1)
        for row in results
    )


def fit_transform_spark_lda(articles_df, num_topics, num_features, max_iter, seed):
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="themes_v1", outputCol="features"
    )
    corpus_df = materialise(
        hashing_tf.transform(articles_df.select("doc_id", "themes_v1"))
    )
    lda = LDA(
        k=num_topics,
        maxIter=max_iter,
        seed=seed,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.01,
    )
    return materialise(lda.fit(corpus_df).transform(corpus_df))


@pytest.mark.parametrize(
    ("lengths", "topics", "slots", "seed"),
    [
        ([0, 1, 2, 3, 5, 9, 12, 14, 70] * 40, 12, 1 << 15, 0),
        ([4, 30] * 50, 3, 7, -5),
        ([0, 3], 2, 16, 1),
    ],
)
def test_topic_distributions_match_spark_lda(
    spark, monkeypatch, lengths, topics, slots, seed
):
    rng = random.Random(7)
    themes = [f"T{i}" for i in range(200)]
    rows = [
        {"doc_id": str(i), "themes_v1": rng.sample(themes, length)}
        for i, length in enumerate(lengths)
    ]
    articles_df = materialise(
        make_input_tables(spark, articles=rows)["articles"].repartition(3)
    )
    monkeypatch.setattr(mixtures, "_BLOCK_VALUES", 800)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        results = collect_dicts(
            discover_topics(
                spark, {"articles": articles_df}, topics=topics, slots=slots, seed=seed
            )
        )
    distributions = {row["doc_id"]: row["topic_shares"] for row in results}
    assert len(results) == len(distributions) == len(rows)
    for row in fit_transform_spark_lda(articles_df, topics, slots, 10, seed).collect():
        expected = (
            row.topicDistribution.toArray() if row.themes_v1 else [1 / topics] * topics
        )
        assert distributions[row.doc_id] == pytest.approx(expected, abs=1e-9)


def test_batched_topic_inference_is_faster_than_spark_lda(spark):
    def measure_executor_time(action):
        return sum(
            stage.executorRunTime() for stage in collect_stage_metrics(spark, action)
        )

    themes = F.expr(
        "array_distinct(transform(sequence(1, 12), n -> concat(id % 12, '_', pmod(hash(id, n), 40))))"
    )
    template_df = F.broadcast(make_input_tables(spark, articles=[{}])["articles"])
    articles_df = materialise(
        spark.range(60_000, numPartitions=1)
        .crossJoin(template_df)
        .withColumn("themes_v1", themes)
    )
    batched_time = min(
        measure_executor_time(
            lambda: discover_topics(spark, {"articles": articles_df}, passes=4)
        )
        for _ in range(2)
    )
    assert batched_time < 0.6 * measure_executor_time(
        lambda: fit_transform_spark_lda(articles_df, 12, 1 << 15, 4, 0)
    )


def make_sparse_vectors(lengths, num_features):
    rng = random.Random(8)
    return pa.array(
        [
            {
                "indices": rng.sample(range(num_features), length),
                "values": [1.0] * length,
            }
            for length in lengths
        ]
    )


def test_padding_overhead_is_low_for_variable_length_articles():
    lengths = [*range(32)] * 400 + [900]
    blocks = list(mixtures._iter_padded_blocks(make_sparse_vectors(lengths, 1000), 12))
    assert (
        sorted(row for rows, _, _ in blocks for row in rows)
        == np.flatnonzero(lengths).tolist()
    )
    assert sum(counts.sum() for _, _, counts in blocks) == sum(lengths)
    assert sum(counts.size for _, _, counts in blocks) < 1.15 * sum(lengths)


def test_slowly_converging_articles_are_batched_across_blocks(monkeypatch):
    rng = np.random.default_rng(9)
    vectors = make_sparse_vectors([10] * 2000, 300)
    calls = []
    original_ratios = mixtures._ratios
    model = (
        mixtures._topic_term_likelihoods(rng.gamma(100, 0.01, (12, 300))),
        np.full(12, 1 / 12),
        rng.gamma(100, 0.01, 12),
    )
    monkeypatch.setattr(mixtures, "_BLOCK_VALUES", 100 * 10 * 12)
    monkeypatch.setattr(
        mixtures, "_ratios", lambda *arrays: calls.append(1) or original_ratios(*arrays)
    )
    combined_result = mixtures._infer_topic_mixtures(vectors, *model)
    combined_call_count = len(calls)
    calls.clear()
    per_block_result = np.hstack(
        [
            mixtures._infer_topic_mixtures(vectors.slice(offset, 100), *model)
            for offset in range(0, 2000, 100)
        ]
    )
    assert combined_result == pytest.approx(per_block_result, abs=1e-9)
    assert combined_call_count < 0.7 * len(calls)
