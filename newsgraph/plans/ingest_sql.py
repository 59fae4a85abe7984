"""DuckDB reference query that defines the expected output of a strict load."""

from newsgraph.functions.fragments_sql import record_files
from newsgraph.parsing.records_sql import QUARANTINE_BAD_LINES_SQL

STRICT_BATCH_LOAD_SQL = f"""
WITH bad AS (SELECT DISTINCT line_id FROM ({QUARANTINE_BAD_LINES_SQL}) WHERE reason = 'bad_value')
SELECT family, stamp[:12] AS batch_key, count(*) AS line_count, count(bad.line_id) AS bad_lines,
       bad_lines = 0 AS accepted, if(accepted, line_count, 0) AS stored_rows
FROM {record_files("feed_lines")} lines LEFT JOIN bad ON bad.line_id = lines.line_id
GROUP BY family, batch_key
"""
