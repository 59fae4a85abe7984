"""Single-shuffle detection of keys shared by multiple records, for skewed data with mostly unique keys and a few hot ones.

A key that occurs twice within one batch is known to recur. Only one of those rows must be co-located with the rows from
other batches; the rest are salted by record id. Each key therefore sends at most one unsalted row per batch to a task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgraph.llm.corpus import ROW_KEY_COLUMNS, row_key

_ALONE, _FIRST_OF_SEVERAL, _FURTHER = range(3)
_UNKNOWN_FREQUENCY = 2**63 - 1


def with_deterministic_order(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the row key and ``columns``, sorted within partitions so that a retried task produces the same batches."""
    return docs.select(*row_key(), *columns).sortWithinPartitions(*ROW_KEY_COLUMNS)


def sightings(
    keys: np.ndarray, known_to_recur: np.ndarray | bool = False
) -> np.ndarray:
    """Compute the ``sighting`` column (unique, first or later occurrence) for a :func:`with_deterministic_order` batch."""
    index = pd.Index(keys)
    first_row_codes = np.where(
        index.duplicated(keep=False) | known_to_recur, _FIRST_OF_SEVERAL, _ALONE
    )
    return np.where(index.duplicated(), _FURTHER, first_row_codes).astype(np.int8)


def filter_recurring_keys(
    df: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key occurs more than once and add the key's ``frequency``. Requires a ``sighting`` column.

    All rows of a key get the same frequency: their count, or the maximum bigint if any batch contains the key twice.
    """
    salted_window = Window.partitionBy(
        key, F.when(F.col("sighting") == _FURTHER, F.hash(*salt_columns))
    )
    frequency = F.when(
        F.max("sighting").over(salted_window) == _ALONE,
        F.count("*").over(salted_window),
    ).otherwise(_UNKNOWN_FREQUENCY)
    return df.withColumn("frequency", frequency).where("frequency > 1").drop("sighting")
