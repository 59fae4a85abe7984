"""DuckDB reference queries for the maintenance jobs."""

from newsgraph.functions.fragments_sql import parse_timestamp

COMPACT_STORE_SQL = f"""
SELECT CASE record_id.translingual WHEN true THEN 'translingual' WHEN false THEN 'eng' END AS family,
       (({parse_timestamp("record_id.file_stamp::VARCHAR")}) AT TIME ZONE 'UTC')::DATE AS file_day,
       count(*) AS records, count(DISTINCT nullif(doc_id, '')) AS documents,
       coalesce(sum(tone.word_count), 0)::BIGINT AS words, coalesce(sum(len(scores)), 0)::BIGINT AS score_entries,
       ceil(count(*) / 30000)::BIGINT AS data_files
FROM articles
GROUP BY ALL
"""

UPSERT_REISSUED_RECORDS_SQL = """
WITH incoming AS MATERIALIZED (
    SELECT try_cast(f[1][:14] AS BIGINT) AS stamp, f[1][16] = 'T' AS translated,
           try_cast(ltrim(f[1][16:], 'T') AS INTEGER) AS number, f[4] AS source_name, f[5] AS doc_id
    FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM feed_lines)
    WHERE len(f) = 27 AND regexp_full_match(f[1], '[0-9]{14}-T?[0-9]{1,9}')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY stamp, translated, number)
), held AS (
    SELECT record_id.file_stamp AS stamp, record_id.translingual AS translated, record_id.number_in_batch AS number, *
    FROM articles
)
SELECT record_id, source_name, doc_id, 'kept' AS outcome FROM held ANTI JOIN incoming USING (stamp, translated, number)
UNION ALL
SELECT {file_stamp: stamp, translingual: translated, number_in_batch: number}, source_name, doc_id,
       coalesce(outcome, 'inserted')
FROM incoming
LEFT JOIN (SELECT DISTINCT stamp, translated, number, 'replaced' AS outcome FROM held) USING (stamp, translated, number)
"""

DEDUPE_STORE_SQL = """
SELECT record_id, published_at, doc_id, source_name, count(*) OVER same_id AS copies,
       count(DISTINCT doc_id) OVER same_id AS documents
FROM articles
WHERE record_id.file_stamp <> 0 AND record_id.translingual IS NOT NULL AND record_id.number_in_batch IS NOT NULL
WINDOW same_id AS (PARTITION BY record_id)
QUALIFY row_number() OVER (same_id ORDER BY published_at DESC NULLS LAST, doc_id NULLS LAST, source_name NULLS LAST) = 1
"""
