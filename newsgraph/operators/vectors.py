"""Sparse feature vectors for Spark ML, with a unique feature index for each term."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgraph.operators.materialise import materialise_as_table
from newsgraph.schema import concat_schemas, struct

_SPARSE_VECTOR_TYPE = 0


def with_sparse_features(df: DataFrame, terms: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``entries`` with a sparse ``features`` vector; return the materialised DataFrame and the vector size.

    ``entries`` is an array of distinct (term, weight) pairs. The single column of ``terms`` defines the vocabulary,
    and out-of-vocabulary terms are dropped. Intended for code lists such as themes and dimensions: the vocabulary
    is held in memory, as is a model's coefficient for each term.
    """
    vocabulary = terms.dropna().distinct().toArrow()[0].combine_chunks().sort()
    num_features = max(len(vocabulary), 1)

    @F.arrow_udf("indices array<int>, values array<double>")
    def encode_entries(entries: pa.Array) -> pa.Array:
        term_names, weights = entries.flatten().flatten()
        row_indices = np.repeat(
            np.arange(len(entries)), entries.value_lengths().fill_null(0)
        )
        batch = pa.record_batch(
            [row_indices, pc.index_in(term_names, vocabulary), weights],
            names=["row", "slot", "weight"],
        )
        batch = batch.drop_null().sort_by([("row", "ascending"), ("slot", "ascending")])
        offsets = np.searchsorted(batch["row"], np.arange(len(entries) + 1)).astype(
            np.int32
        )
        fields = [
            pa.ListArray.from_arrays(offsets, batch[name])
            for name in ("slot", "weight")
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    # This struct matches VectorUDT's Parquet layout, so it can be read back as a vector.
    encoded = encode_entries("entries")
    header = F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"), F.lit(
        num_features
    ).alias("size")
    vector = F.struct(
        *header, encoded["indices"].alias("indices"), encoded["values"].alias("values")
    )
    schema = concat_schemas(df.drop("entries").schema, struct(features=VectorUDT()))
    return (
        materialise_as_table(df.withColumn("features", vector).drop("entries"), schema),
        num_features,
    )
