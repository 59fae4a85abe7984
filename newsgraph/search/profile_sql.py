"""DuckDB reference queries for the exports and column completeness statistics."""

from pyspark.sql.types import ArrayType, StringType, StructField

from newsgraph.schema import RECORD_SCHEMA

EXPORT_RECORD_HEADERS_SQL = "SELECT record_id.*, published_at, source_kind, source_name, doc_id, extras.* FROM articles"

EXPORT_SCORES_SQL = (
    "SELECT record_id.*, s.* FROM (SELECT record_id, unnest(scores) AS s FROM articles)"
)


def _fill_counts_sql(ordinal: int, field: StructField) -> str:
    name = field.name
    is_array = isinstance(field.dataType, ArrayType)
    is_empty = (
        f"len({name}) = 0"
        if is_array or isinstance(field.dataType, StringType)
        else "false"
    )
    element_count, max_size = (
        f"coalesce({agg_func}(len({name})), 0)" if is_array else "NULL"
        for agg_func in ("sum", "max")
    )
    return f"""
        SELECT '{name}' AS column_name, {ordinal} AS column_no, count(*) AS total_rows, count({name}) AS non_null_rows,
               count(*) FILTER ({is_empty}) AS empty_rows, {element_count}::BIGINT AS elements,
               {max_size}::INTEGER AS longest_list
        FROM articles
    """


COLUMN_FILL_COUNTS_SQL = "UNION ALL".join(
    _fill_counts_sql(ordinal, field)
    for ordinal, field in enumerate(RECORD_SCHEMA, start=1)
)
