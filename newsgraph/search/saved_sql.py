"""DuckDB reference queries that define the expected results of the saved searches."""

from newsgraph.functions.fragments_sql import FINITE_TONE, MENTIONS

SEARCH_MATCHES = f"""(
    WITH {MENTIONS},
    conditions AS (
        SELECT *, count(*) OVER (PARTITION BY search_id) AS needed FROM (SELECT DISTINCT * FROM saved_searches)
    ),
    met AS (
        SELECT search_id, row_no
        FROM conditions JOIN (SELECT DISTINCT row_no, kind, term FROM mentions) USING (kind, term)
        GROUP BY search_id, row_no, needed
        HAVING count(*) = needed
    )
    SELECT * FROM met JOIN numbered USING (row_no)
)"""

RUN_SAVED_SEARCHES_SQL = f"""
SELECT search_id, count(row_no) AS records, count(DISTINCT nullif(source_name, '')) AS sources,
       max(published_at) AS latest_at, avg({FINITE_TONE}) AS avg_tone
FROM (SELECT DISTINCT search_id FROM saved_searches) LEFT JOIN {SEARCH_MATCHES} USING (search_id)
GROUP BY search_id
"""
