"""Export and profile the full record table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from newsgraph.functions.sketches import lane, merged_quantiles, quantile_sketch
from newsgraph.functions.values import is_finite
from newsgraph.schema import RECORD_SCHEMA, TONE_SCHEMA
from newsgraph.sources.tables import Tables, read_articles

QUARTILE_RANK_ERROR = 0.001


def export_record_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flatten each record's header and page metadata for tools that cannot read nested data."""
    articles = read_articles(spark, tables)
    return articles.select(
        "record_id.*",
        "published_at",
        "source_kind",
        "source_name",
        "doc_id",
        "extras.*",
    )


def export_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Explode the content-analysis scores into one flat row per score, with its record id."""
    return read_articles(spark, tables).select("record_id.*", F.inline("scores"))


def _value_length_sql(field: StructField) -> str:
    """Build a SQL expression that yields null for null, the size of an array, 0 for an empty string and 1 otherwise.

    The expression reads at most one field of a struct.
    """
    name, data_type = field.name, field.dataType
    if isinstance(data_type, ArrayType):
        is_nested = isinstance(data_type.elementType, StructType)
        numeric_field = (
            next(
                f.name
                for f in data_type.elementType
                if not isinstance(f.dataType, StringType)
            )
            if is_nested
            else None
        )
        return (
            f"array_size({name}.{numeric_field})"
            if numeric_field
            else f"array_size({name})"
        )
    return (
        f"int({name} <> '')"
        if isinstance(data_type, StringType)
        else f"if({name} IS NULL, NULL, 1)"
    )


def column_fill_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute completeness statistics for each of the 27 columns in a single pass, without shuffling records."""
    profile_exprs = []
    for ordinal, field in enumerate(RECORD_SCHEMA, start=1):
        name = field.name
        is_array = isinstance(field.dataType, ArrayType)
        element_count, max_size = (
            (f"nvl(sum({name}), 0)", f"nvl(max({name}), 0)")
            if is_array
            else ("NULL", "NULL")
        )
        profile_exprs.append(
            f"struct('{name}' AS column_name, {ordinal} AS column_no, count(*) AS total_rows, "
            f"count({name}) AS non_null_rows, count_if({name} = 0) AS empty_rows, "
            f"bigint({element_count}) AS elements, int({max_size}) AS longest_list)"
        )
    lengths = read_articles(spark, tables).selectExpr(
        *(f"{_value_length_sql(field)} AS {field.name}" for field in RECORD_SCHEMA)
    )
    return lengths.selectExpr(f"inline(array({', '.join(profile_exprs)}))")


def _merge_summaries_sql(name: str) -> str:
    """Build a Spark SQL aggregate that merges one measure's partial summaries across ``lane`` groups."""
    count = f"nvl(sum({name}.n), 0)"
    mean = f"try_divide(sum({name}.n * {name}.mean), {count})"
    partial_sum_squares = (
        f"nvl(part.n * (part.variance + pow(part.mean - {mean}, 2)), 0)"
    )
    moments = f"collect_list(struct({name}.n, {name}.mean, {name}.variance))"
    sum_squares = (
        f"aggregate({moments}, 0D, (total, part) -> total + {partial_sum_squares})"
    )
    return (
        f"struct('{name}' AS measure_name, {count} AS value_count, {mean} AS mean_value, "
        f"if({count} > 1, sqrt({sum_squares} / ({count} - 1)), NULL) AS stddev_value, "
        f"min({name}.least) AS min_value, max({name}.most) AS max_value, "
        f"if({count} > 0, {merged_quantiles(f'{name}.sketch', (0.25, 0.5, 0.75))}, NULL) AS quartiles)"
    )


def numeric_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles over the finite values of each tone measure."""
    measures = {
        name: F.col(f"tone.{name}").cast("double") for name in TONE_SCHEMA.names
    }
    partial_aggs = (
        f"struct(count({name}) AS n, avg({name}) AS mean, var_pop({name}) AS variance, min({name}) AS least, "
        f"max({name}) AS most, {quantile_sketch(name, QUARTILE_RANK_ERROR)} AS sketch) AS {name}"
        for name in measures
    )
    return (
        read_articles(spark, tables)
        .select(
            lane(spark),
            *(
                F.when(is_finite(value), value).alias(name)
                for name, value in measures.items()
            ),
        )
        .groupBy("lane")
        .agg(*map(F.expr, partial_aggs))
        .selectExpr(f"inline(array({', '.join(map(_merge_summaries_sql, measures))}))")
        .selectExpr(
            "* EXCEPT (quartiles)",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
        )
    )
