"""DuckDB reference queries for the entity index and search ranking."""

from newsgraph.functions.fragments_sql import MENTIONS

BUILD_ENTITY_INDEX_SQL = f"""
WITH {MENTIONS}
SELECT kind, term, record_id.file_stamp, record_id.translingual, record_id.number_in_batch,
       min(char_offset) AS first_offset
FROM mentions JOIN numbered USING (row_no)
WHERE record_id.file_stamp IS NOT NULL AND record_id.translingual IS NOT NULL AND record_id.number_in_batch IS NOT NULL
GROUP BY ALL
"""

RECORDS_BY_INDEX_SQL = f"""
SELECT * EXCLUDE (kind, term) FROM ({BUILD_ENTITY_INDEX_SQL}) WHERE kind = 'place' AND term = 'Kirrowen'
"""

RANK_SEARCH_HITS_SQL = f"""
WITH entries AS MATERIALIZED ({BUILD_ENTITY_INDEX_SQL}),
indexed AS (SELECT count(DISTINCT (file_stamp, translingual, number_in_batch)) FROM entries),
weights AS (
    SELECT kind, term, ln(1 + (FROM indexed) / count(*)) AS weight
    FROM entries GROUP BY kind, term
),
scored AS (
    SELECT search_id, file_stamp, translingual, number_in_batch, count(*) AS conditions_met,
           round(sum(weight), 6) AS score
    FROM (SELECT DISTINCT * FROM saved_searches) JOIN weights USING (kind, term) JOIN entries USING (kind, term)
    GROUP BY ALL
)
SELECT search_id, row_number() OVER (
           PARTITION BY search_id ORDER BY score DESC, file_stamp DESC, translingual, number_in_batch
       ) AS rank_no, * EXCLUDE (search_id)
FROM scored QUALIFY rank_no <= 20
"""
