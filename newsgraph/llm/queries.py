"""Queries that run the operators on corpus tables, each returning a report with one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.llm.bpe import Tokenizer, encode_documents
from newsgraph.llm.contamination import find_contamination
from newsgraph.llm.corpus import join_labels, read_corpus
from newsgraph.llm.extraction import extract_main_text
from newsgraph.llm.jaccard import jaccard_classes
from newsgraph.llm.quality import fit_quality_model, score_quality
from newsgraph.llm.repeats import remove_repeats
from newsgraph.llm.shingles import Similarity
from newsgraph.llm.toxicity import fit_toxicity_model, score_toxicity
from newsgraph.llm.warc import index_archives, write_archives
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.tables import Tables


def _read_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_corpus(spark, tables, "documents").select("doc_id", "text")


def training_labels(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the training split of the labels. The rest are held out for evaluation."""
    return read_corpus(spark, tables, "labels").filter(~join_labels())


def suffix_array_dedup(
    spark: SparkSession, tables: Tables, length: int = 100
) -> DataFrame:
    """Report the byte count and spans of each document's duplicate passages, and a digest of the remaining text."""
    return remove_repeats(_read_texts(spark, tables), length).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "removed",
    )


def quality_scores(
    spark: SparkSession, tables: Tables, threshold: float = 0.3
) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out of training."""
    docs = _read_texts(spark, tables)
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, tables)), threshold
    )
    return scored.select(
        "doc_id", join_labels().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, tables: Tables, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text, to audit tokenisation."""
    return encode_documents(
        _read_texts(spark, tables), Tokenizer.load(spark, rank_file), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(
    spark: SparkSession, tables: Tables, words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches directly."""
    return jaccard_classes(_read_texts(spark, tables), Similarity(words, percent))


def benchmark_contamination(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    return find_contamination(
        _read_texts(spark, tables), read_corpus(spark, tables, "benchmark")
    )


def archive_pages(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read the archives back to build an index."""
    archives = write_archives(
        read_corpus(spark, tables, "pages"), output_folder(spark, output).uri
    )
    return index_archives(archives).drop("path", "offset")


def toxicity_scores(
    spark: SparkSession, tables: Tables, threshold: float = 0.5
) -> DataFrame:
    """Return each document's toxicity probability, its offending sentences, and whether its label was held out."""
    docs = _read_texts(spark, tables)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, tables)), threshold
    )
    return scored.select(
        "doc_id", join_labels().alias("held_out"), "score", "predicted", "offending"
    )


def main_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_corpus(spark, tables, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )
