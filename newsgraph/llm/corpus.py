"""Corpus table schemas, plus the row key, text and label helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsgraph.llm.batches import configure_arrow_batch_size
from newsgraph.operators.skew import join_lookup
from newsgraph.sources.tables import Tables, read_columns

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Composite key that identifies and orders documents, even when IDs are null or duplicated.
ROW_KEY_COLUMNS = ["ordinal", "variant"]

_MAX_ORDINAL = 2**63 - 1


def read_corpus(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema. Also calls :func:`configure_arrow_batch_size`."""
    configure_arrow_batch_size(spark)
    return read_columns(
        spark,
        tables,
        name,
        StructType.fromDDL(TABLES[name]),
        spread=name in ("documents", "pages"),
    )


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> list[Column]:
    """Derive the :data:`ROW_KEY_COLUMNS` from ``doc_id`` and ``text``. Rows with a null ID sort last."""
    ordinal = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ORDINAL))
    return [ordinal.alias("ordinal"), F.xxhash64("text").alias("variant")]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def join_labels(id_column: str = "doc_id", num_folds: int = 5) -> Column:
    """Check whether an ID is in the deterministic holdout fold used for evaluation. Always false for a null ID."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(0)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return (``text``, ``label``) for documents labelled 0 or 1, ignoring null, non-binary and conflicting labels."""
    consistent_labels = (
        labels.filter(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label_column).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    return join_lookup(
        docs.select("doc_id", sanitize_text().alias("text")),
        consistent_labels,
        ["doc_id"],
    ).select("text", "label")
