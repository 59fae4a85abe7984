"""DuckDB reference queries for the streaming aggregations' results after all input has been processed."""

from newsgraph.functions.fragments_sql import FINITE_TONE, distinct_values, record_files

STREAM_PERIOD_COUNTS_SQL = f"""
SELECT batch_period, to_timestamp(floor(epoch(stamp_ts) / seconds) * seconds) AS window_start, family,
       count(*) AS line_count, count(*) FILTER (len(string_split(line, chr(9))) <> 27) AS corrupt_lines
FROM (
    SELECT *, unnest(['15min', 'hourly', 'daily']) AS batch_period, unnest([900, 3600, 86400]) AS seconds
    FROM {record_files("feed_lines")}
)
GROUP BY ALL
"""

STREAM_THEME_TONE_SQL = f"""
SELECT to_timestamp((floor(epoch_us(published_at) / 21600e6) - back) * 21600) AS window_start, theme,
       count(*) AS records, avg({FINITE_TONE}) AS avg_tone
FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS back
    FROM (SELECT published_at, tone, unnest({distinct_values("themes_v1")}) AS theme FROM articles)
)
WHERE published_at IS NOT NULL
GROUP BY ALL
"""

STREAM_DOCUMENT_REGISTER_SQL = """
SELECT doc_id, min(published_at) AS first_seen, max(published_at) AS last_seen, count(*) AS records,
       first(extras.title ORDER BY published_at DESC, extras.title NULLS LAST) AS latest_title
FROM articles
WHERE published_at IS NOT NULL AND doc_id <> ''
GROUP BY doc_id
"""
