"""Operators for exploding array columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.functions.values import as_column


def explode_with_first_flag(
    df: DataFrame, array_col: Column | str, output_col: str, by: str | None = None
) -> DataFrame:
    """Explode an array into ``output_col``, setting ``is_first`` on one occurrence of each distinct value per record.

    The flag lets a single aggregation count both mentions and records without shuffling by record. If ``by`` is set,
    structs are compared on that field only, which must be their first field.
    """
    field_suffix = f".{by}" if by else ""
    return (
        df.withColumn("sorted_values", F.sort_array(array_col))
        .select("*", F.posexplode_outer("sorted_values").alias("position", output_col))
        .filter(F.col(output_col).isNotNull())
        .withColumn(
            "is_first",
            F.expr(
                f"NOT (get(sorted_values, position - 1){field_suffix} <=> {output_col}{field_suffix})"
            ),
        )
        .drop("sorted_values", "position")
    )


def explode_by_kind(
    df: DataFrame, arrays_by_kind: Mapping[str, Column | str], output_col: str
) -> DataFrame:
    """Explode several arrays of the same type into ``output_col``, labelling each row with its array's ``kind``."""
    labelled_arrays = F.array(
        *(
            F.struct(F.lit(kind), as_column(values).alias("values"))
            for kind, values in arrays_by_kind.items()
        )
    )
    labelled_df = df.select("*", F.inline(labelled_arrays).alias("kind", "values"))
    return labelled_df.withColumn(output_col, F.explode("values")).drop("values")
