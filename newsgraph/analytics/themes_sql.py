"""DuckDB reference queries for the theme reports."""

from newsgraph.functions.fragments_sql import DAY, FINITE_TONE, WEEK, distinct_values

DAILY_THEME_TONE_SQL = f"""
WITH dated AS (
    SELECT {DAY} AS day_utc, themes_v2, {FINITE_TONE} AS t, count(*) OVER (PARTITION BY day_utc) AS day_records
    FROM articles
    WHERE published_at IS NOT NULL
)
SELECT day_utc, theme, count(*) AS records, sum(len([1 FOR e IN themes_v2 IF e.theme = theme]))::BIGINT AS mentions,
       avg(t) AS avg_tone, count(*) FILTER (t < 0) AS negative_records, count(*) / max(day_records) AS day_share
FROM (SELECT *, unnest({distinct_values("themes_v2", "theme")}) AS theme FROM dated)
GROUP BY day_utc, theme
"""

THEME_SPIKES_SQL = f"""
WITH daily AS (
    SELECT theme, day_utc, count(*) AS records
    FROM (SELECT {DAY} AS day_utc, unnest({distinct_values("themes_v1")}) AS theme FROM articles)
    GROUP BY ALL
)
SELECT d.theme, d.day_utc, d.records, coalesce(sum(p.records), 0)::BIGINT AS prior_records,
       7 * d.records / sum(p.records) AS spike_ratio
FROM daily d LEFT JOIN daily p ON p.theme = d.theme AND p.day_utc BETWEEN d.day_utc - 7 AND d.day_utc - 1
WHERE d.day_utc >= (SELECT min({DAY}) + 7 FROM articles) AND d.records >= 3
GROUP BY d.theme, d.day_utc, d.records
HAVING 7 * d.records >= 3 * prior_records
"""

EXACT_THEME_REACH_SQL = f"""
SELECT theme, week_start, count(DISTINCT nullif(doc_id, '')) AS documents,
       count(DISTINCT nullif(source_name, '')) AS sources, len(list_distinct(flatten(list(named)))) AS people
FROM (
    SELECT {WEEK} AS week_start, doc_id, source_name, {distinct_values("persons_v2", "person")} AS named,
           unnest({distinct_values("themes_v1")}) AS theme
    FROM articles
    WHERE published_at IS NOT NULL
)
GROUP BY GROUPING SETS ((theme, week_start), (theme))
"""
