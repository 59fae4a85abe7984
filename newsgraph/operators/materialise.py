"""Materialise intermediate results to shared storage so that they are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from newsgraph.settings import (
    broadcast_bytes,
    rows_per_key,
    shuffle_partitions,
    with_defaults,
)
from newsgraph.sources.filesystem import OwnFolder, checkpoint_folder, scratch_folder


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(
    rows: DataFrame, schema: StructType | None = None, under: OwnFolder | None = None
) -> DataFrame:
    """Materialise as Parquet, which has more overhead than a checkpoint but gives the optimiser the actual size.

    A checkpoint inherits its plan's size estimate, which quickly grows to millions of digits in iterative self-joins.
    Upstream shuffle files are cleaned up immediately because they will not be read again. The table lives until the
    application ends or, if ``under`` is given, as long as that parent folder.
    """
    uri = (
        (OwnFolder(under, "table") if under else scratch_folder(rows.sparkSession))
        .child("rows")
        .uri
    )
    with with_defaults(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        rows.write.parquet(uri, compression="zstd")
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(uri)


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its row count and in-memory size, or upper bounds for both."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast size threshold."""
        return self.size_bytes <= broadcast_bytes(self.rows.sparkSession)

    @property
    def tasks(self) -> int:
        """The target number of partitions for this row count, capped at the shuffle partition count."""
        spark = self.rows.sparkSession
        return min(2 + self.count // rows_per_key(spark), shuffle_partitions(spark))

    def derive(self, rows: DataFrame, at_most_times: int) -> SizedDataFrame:
        """Wrap a DataFrame known to be no larger than this one multiplied by ``at_most_times``.

        It is materialised and measured only if that upper bound exceeds the broadcast threshold.
        """
        bounded = SizedDataFrame(
            rows, self.count * at_most_times, self.size_bytes * at_most_times
        )
        return bounded if bounded.fits_broadcast else materialise_with_stats(rows)

    def named(self, *columns: str) -> SizedDataFrame:
        """Select the first ``len(columns)`` columns and rename them to ``columns``."""
        return replace(
            self,
            rows=self.rows.select(self.rows.columns[: len(columns)]).toDF(*columns),
        )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("element", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size_sql}), 0)"
    return "8L"


def materialise_with_stats(
    rows: DataFrame, materialise_fn: Callable[[DataFrame], DataFrame] = materialise
) -> SizedDataFrame:
    """Materialise the DataFrame, then compute its row count and estimated size in bytes."""
    # An Observation would avoid the second pass, but in Spark 4.1 it leaves the session unable to apply ML models.
    materialised_df = materialise_fn(rows)
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _byte_size_sql(f"`{field.name}`", field.dataType)
                for field in rows.schema
            ),
        ]
    )
    return SizedDataFrame(
        materialised_df,
        *materialised_df.selectExpr("count(*)", f"nvl(sum({row_size_sql}), 0)").first(),
    )
