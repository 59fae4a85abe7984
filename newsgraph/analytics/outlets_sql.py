"""DuckDB reference queries for the outlet reports."""

import string

from newsgraph.functions.fragments_sql import DAY, FINITE_TONE, distinct_values

SOURCE_PROFILES_SQL = f"""
WITH leading_themes AS (
    SELECT source_name, top_theme
    FROM (SELECT source_name, unnest({distinct_values("themes_v1")}) AS top_theme FROM articles)
    GROUP BY source_name, top_theme
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, top_theme) = 1
)
SELECT source_name, count(*) AS records, count(DISTINCT nullif(doc_id, '')) AS documents,
       min(published_at) AS first_seen, max(published_at) AS last_seen, count(DISTINCT {DAY}) AS active_days,
       median({FINITE_TONE}) AS median_tone, count(*) FILTER (record_id.translingual) / count(*) AS translated_share,
       top_theme
FROM articles LEFT JOIN leading_themes USING (source_name)
WHERE source_name <> ''
GROUP BY ALL
"""

PUBLICATION_LAG_SQL = """
SELECT source_name, records, future_dated, lags[(len(lags) + 1) // 2] AS median_seconds,
       lags[(9 * len(lags) + 9) // 10] AS p90_seconds, lags[-1] AS max_seconds
FROM (
    SELECT source_name, count(*) AS records, count(*) FILTER (delay < 0) AS future_dated,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS lags
    FROM (SELECT source_name, (epoch_us(published_at) - epoch_us(extras.pub_timestamp)) / 1e6 AS delay FROM articles)
    WHERE source_name <> '' AND delay IS NOT NULL
    GROUP BY source_name
)
"""


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


SOURCE_LINK_GRAPH_SQL = f"""
WITH edges AS (
    SELECT regexp_replace({_ascii_lower("source_name")}, '^www[.]', '') AS from_host,
           regexp_extract({_ascii_lower("link")}, '^https?://(?:www[.])?([^/?#:]*)', 1) AS to_host,
           count(*) AS links, count(DISTINCT nullif(doc_id, '')) AS documents
    FROM (SELECT source_name, doc_id, unnest(string_split(extras.links, ';')) AS link FROM articles)
    WHERE from_host <> '' AND to_host <> '' AND from_host <> to_host
    GROUP BY ALL
)
SELECT *, EXISTS (FROM edges back WHERE back.from_host = e.to_host AND back.to_host = e.from_host) AS is_mutual
FROM edges e
"""
