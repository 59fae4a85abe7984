"""Tests for the corpus pipeline. The documents and benchmark item defined here are synthetic."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from newsgraph.llm.corpus import TABLES
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts


@pytest.fixture
def corpus(spark):
    rng = random.Random(16)
    texts = {doc_id: generate_text(rng, rng.randint(5, 40)) for doc_id in range(60)}
    texts |= {doc_id: " | ".join(words(rng, 90)) for doc_id in range(100, 140)}
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id in texts]
    passage = generate_text(rng, 9)
    benchmark_item = generate_text(rng, 4)
    unique_prefix = generate_text(rng, 20)
    texts |= {
        60: f"{texts[0]} More.",
        61: f"{generate_text(rng, 20)} {passage}",
        62: f"{unique_prefix}\n{passage}",
    }
    texts |= {63: f"{generate_text(rng, 20)} {benchmark_item}"}
    rows = [
        (doc_id, text, None, "here", len(text or ""))
        for doc_id, text in [*texts.items(), *make_edge_case_documents()]
    ]
    rows_by_table = {
        "documents": rows,
        "labels": labels,
        "benchmark": [(0, benchmark_item)],
    }
    return (
        {
            name: table(spark, TABLES[name], rows)
            for name, rows in rows_by_table.items()
        },
        texts,
        f"{unique_prefix}\n",
    )


def test_each_stage_removes_only_targeted_content(spark, corpus, tmp_path):
    tables, expected, unique_prefix = corpus
    docs_df = with_conflicting_columns(tables["documents"])
    columns = docs_df.columns
    for (name, stage), dropped_ids in zip(STAGES, [range(100, 140), [60], [], [63]]):
        stage(spark, docs_df, tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        expected |= {62: unique_prefix} if name == "repeated_passages" else {}
        remaining_rows = collect_dicts(docs_df.filter("doc_id < 9000"))
        assert docs_df.columns == columns and all(
            row["n_chars"] == len(row["text"]) for row in remaining_rows
        )
        assert {row["doc_id"]: row["text"] for row in remaining_rows} == expected

    tokenized_rows = collect_dicts(STAGES[-1][1](spark, docs_df, tables))
    assert len(tokenized_rows) == docs_df.count() and all(
        row["round_trip"] for row in tokenized_rows
    )
    assert all(
        row["n_tokens"] == len(row["token_ids"]) and row["source"] == "here"
        for row in tokenized_rows
    )


def test_empty_input_returns_no_tokens(spark):
    tokens_df = run(
        spark, {name: table(spark, schema, []) for name, schema in TABLES.items()}
    )
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()


def test_run_preserves_input_and_deletes_intermediate_outputs(
    spark, tmp_path, monkeypatch
):
    table(spark, TABLES["documents"], [(1, "text", None, None, 4)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    input_paths = []

    def record_input_path(spark, docs_df, tables):
        input_paths.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_input_path)] * 3)
    assert [row["text"] for row in collect_dicts(run(spark, str(tmp_path)))] == ["text"]
    assert [path.exists() for path in input_paths] == [True, False, False]
