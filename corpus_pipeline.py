"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

``TABLES`` is a directory containing ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's
output and is materialised as Parquet before the next starts. Null and empty texts pass through unless the classifier
rejects them, rows with a null id are processed normally, duplicate rows are treated as near duplicates, and
extra columns are preserved. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.llm.bpe import Tokenizer, encode_documents
from newsgraph.llm.contamination import drop_contaminated
from newsgraph.llm.corpus import read_corpus
from newsgraph.llm.jaccard import drop_near_duplicates
from newsgraph.llm.quality import fit_quality_model, filter_by_quality
from newsgraph.llm.queries import training_labels
from newsgraph.llm.repeats import drop_repeated_passages
from newsgraph.llm.shingles import Similarity
from newsgraph.operators.materialise import materialise_as_table
from newsgraph.session import build_session
from newsgraph.sources.filesystem import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents, and drop the documents that it rejects."""
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and drop documents that become empty."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. ``round_trip`` flags whether decoding restores the text."""
    encoded = encode_documents(docs, Tokenizer.load(spark), decode=True)
    return encoded.withColumn(
        "round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the :data:`STAGES` to the documents in ``sf_dir``.

    Each stage's output is materialised under ``spark.checkpoint.dir`` and deleted once the next stage completes.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = scratch_folder(spark)
        docs = materialise_as_table(stage(spark, docs, sf_dir), under=stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
