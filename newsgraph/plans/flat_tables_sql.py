"""DuckDB reference query that computes the expected flat table summary from the nested records."""

from pyspark.sql.types import ArrayType

from newsgraph.parsing.codebook_sql import LOAD_CODEBOOK_SQL
from newsgraph.schema import RECORD_SCHEMA

_LIST_SUMMARIES = "\n".join(
    f"UNION ALL SELECT '{name}', coalesce(sum(len({name})), 0)::BIGINT, "
    f"count(DISTINCT nullif(doc_id, '')) FILTER (len({name}) > 0) FROM articles"
    for name in RECORD_SCHEMA.names
    if isinstance(RECORD_SCHEMA[name].dataType, ArrayType)
)

FLAT_TABLE_SUMMARY_SQL = f"""
WITH dimensions AS (SELECT DISTINCT dim_id FROM ({LOAD_CODEBOOK_SQL}) WHERE is_valid),
scored AS (SELECT s.dim_id FROM articles, unnest(scores) t(s))
SELECT *, CASE table_name
    WHEN 'scores' THEN (SELECT count(*) FROM scored ANTI JOIN dimensions USING (dim_id))
    WHEN 'dimensions' THEN (SELECT count(*) FROM dimensions ANTI JOIN scored USING (dim_id)) END AS unmatched_rows
FROM (
    SELECT 'records' AS table_name, count(*) AS row_count, count(DISTINCT nullif(doc_id, '')) AS documents FROM articles
    UNION ALL SELECT 'dimensions', count(*), NULL FROM dimensions
    {_LIST_SUMMARIES}
)
"""
