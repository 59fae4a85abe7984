"""DuckDB reference queries that define the expected output of the codebook job."""

from newsgraph.functions.fragments_sql import parse_integer

TYPED_CODEBOOK_LINES = f"""(
    SELECT line_id, line, f[1] AS dim_id, {parse_integer("f[2]")} AS dictionary_id, {parse_integer("f[3]")} AS dimension_id,
           f[4] AS value_type, f[5] AS language_code, f[6] AS dictionary_name, f[7] AS dimension_name,
           f[8] AS citation, dictionary_id IS NOT NULL AND dimension_id IS NOT NULL AS is_valid
    FROM (
        SELECT *, CASE WHEN len(string_split(line, chr(9))) = 8 THEN string_split(line, chr(9)) END AS f
        FROM codebook_lines
    )
)"""

LOAD_CODEBOOK_SQL = f"""
SELECT * EXCLUDE (line) FROM {TYPED_CODEBOOK_LINES}
WHERE line <> (SELECT line FROM codebook_lines ORDER BY line_id LIMIT 1)
"""
