"""DuckDB reference queries for the geographic reports."""

from newsgraph.functions.fragments_sql import (
    DAY,
    FINITE_TONE,
    IS_POINT,
    WEEK,
    distinct_values,
)

_COUNTRIES = distinct_values("locations_v2", "country_code")

COUNTRY_TONES = f"""(
    SELECT {DAY} AS day_utc, tone.tone AS t, translation_info.source_lang, unnest({_COUNTRIES}) AS country_code
    FROM articles
    WHERE isfinite(tone.tone)
)"""

COUNTRY_TONE_TREND_SQL = f"""
SELECT country_code, d.day_utc, count(*) FILTER (r.day_utc = d.day_utc) AS records,
       avg(t) FILTER (r.day_utc = d.day_utc) AS avg_tone, count(*) AS records_7d, avg(t) AS avg_tone_7d,
       avg(t) FILTER (r.day_utc = d.day_utc - 1) AS previous_day_tone
FROM (SELECT DISTINCT country_code, day_utc FROM {COUNTRY_TONES}) d JOIN {COUNTRY_TONES} r USING (country_code)
WHERE r.day_utc BETWEEN d.day_utc - 6 AND d.day_utc
GROUP BY country_code, d.day_utc
"""

LANGUAGE_TONE_GAP_SQL = f"""
WITH english AS (
    SELECT country_code, count(*) AS n, avg(t) AS english_tone FROM {COUNTRY_TONES}
    WHERE source_lang IS NULL
    GROUP BY ALL
)
SELECT country_code, if(starts_with(source_lang, 'srclc: '), source_lang[8:], source_lang) AS language_code,
       count(*) AS records, avg(t) AS avg_tone, coalesce(n, 0) AS english_records, english_tone
FROM {COUNTRY_TONES} LEFT JOIN english USING (country_code)
WHERE language_code <> ''
GROUP BY ALL
"""

COUNTRY_PAIR_TONE_SQL = f"""
WITH weekly AS (
    SELECT {WEEK} AS week_start, country_a, country_b, count(*) AS records, avg({FINITE_TONE}) AS avg_tone
    FROM (
        SELECT *, unnest({_COUNTRIES}) AS country_b
        FROM (SELECT published_at, tone, locations_v2, unnest({_COUNTRIES}) AS country_a FROM articles)
    )
    WHERE published_at IS NOT NULL AND country_a < country_b
    GROUP BY ALL
)
SELECT w.*, coalesce(p.records, 0) AS previous_records
FROM weekly w
LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.country_a = w.country_a AND p.country_b = w.country_b
"""

GEO_GRID_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT row_no, t, floor(p.latitude)::INTEGER AS lat_cell, floor(p.longitude)::INTEGER AS lon_cell, p.full_name
    FROM (
        SELECT row_no, {FINITE_TONE} AS t, unnest(locations_v2) AS p
        FROM (SELECT row_number() OVER () AS row_no, * FROM articles)
    )
    WHERE {IS_POINT}
), leading_places AS (
    SELECT lat_cell, lon_cell, full_name AS top_place FROM points
    WHERE full_name <> ''
    GROUP BY lat_cell, lon_cell, full_name
    QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY count(*) DESC, full_name) = 1
)
SELECT lat_cell, lon_cell, sum(n)::BIGINT AS mentions, count(*) AS records, avg(t) AS avg_tone, top_place
FROM (SELECT row_no, t, lat_cell, lon_cell, count(*) AS n FROM points GROUP BY ALL)
LEFT JOIN leading_places USING (lat_cell, lon_cell)
GROUP BY ALL
"""

THEME_LOCATION_PROXIMITY_SQL = """
WITH themes AS (
    SELECT row_number() OVER () AS mention_no, * FROM (SELECT locations_v2, unnest(themes_v2) AS m FROM articles)
), assigned AS (
    SELECT m.theme, p.country_code, abs(p.char_offset::BIGINT - m.char_offset) AS distance
    FROM (SELECT *, unnest(locations_v2) AS p, generate_subscripts(locations_v2, 1) AS place_no FROM themes)
    WHERE m.theme <> '' AND p.country_code <> '' AND distance <= 500
    QUALIFY row_number() OVER (PARTITION BY mention_no ORDER BY distance, p.char_offset, place_no) = 1
)
SELECT theme, country_code, count(*) AS mentions, avg(distance) AS avg_distance FROM assigned GROUP BY ALL
"""
