"""DuckDB reference queries for the coverage reports."""

from newsgraph.functions.fragments_sql import DAY, MENTIONS, distinct_values

COVERAGE_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(day_utc, translingual, source_kind)))::INTEGER AS depth, day_utc, translingual,
       source_kind, count(*) AS records, count(DISTINCT nullif(source_name, '')) AS sources,
       count(DISTINCT nullif(doc_id, '')) AS documents, coalesce(sum(tone.word_count), 0)::BIGINT AS words
FROM (SELECT *, {DAY} AS day_utc, record_id.translingual FROM articles)
GROUP BY ROLLUP (day_utc, translingual, source_kind)
HAVING count(*) > 0
"""

TOP_ENTITIES_PER_DAY_SQL = f"""
WITH {MENTIONS}
SELECT day_utc, kind,
       (row_number() OVER (PARTITION BY day_utc, kind ORDER BY documents DESC, entity))::INTEGER AS rank_no,
       entity, documents
FROM (
    SELECT {DAY} AS day_utc, kind, term AS entity, count(DISTINCT doc_id) AS documents
    FROM mentions JOIN numbered USING (row_no)
    WHERE kind IN ('person', 'org', 'place') AND published_at IS NOT NULL AND doc_id <> ''
    GROUP BY ALL
)
QUALIFY rank_no <= 10
"""

FREQUENT_NAMES_SQL = """
SELECT proper_name, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest(all_names).proper_name AS proper_name FROM articles)
WHERE proper_name <> ''
GROUP BY proper_name
QUALIFY mentions * 500 >= total_mentions
"""

REPORTED_COUNTS_SQL = f"""
WITH reports AS (
    SELECT day_utc, source_name, c.*, row_number() OVER (
        PARTITION BY day_utc, c.country_code, c.count_type, c.quantity, c.object_type, c.full_name
    ) = 1 AS is_new
    FROM (SELECT {DAY} AS day_utc, source_name, unnest(counts_v2) AS c FROM articles WHERE published_at IS NOT NULL)
    WHERE c.count_type <> '' AND c.country_code <> '' AND c.quantity > 0
)
SELECT day_utc, country_code, count_type, count(*) AS reports, count(*) FILTER (is_new) AS figures,
       (sum(quantity) FILTER (is_new))::DECIMAL(38, 0) AS total_quantity, max(quantity) AS max_quantity,
       count(DISTINCT nullif(source_name, '')) AS sources
FROM reports
GROUP BY ALL
"""

UPCOMING_DATES_SQL = f"""
WITH announced AS (
    SELECT * FROM (
        SELECT *, try(make_date(m.year_no, m.month_no, m.day_no)) AS mentioned_date
        FROM (SELECT doc_id, published_at, themes_v1, unnest(date_mentions) AS m FROM articles WHERE doc_id <> '')
        WHERE m.year_no BETWEEN 1 AND 9999
    )
    WHERE mentioned_date > {DAY}
), leading_themes AS (
    SELECT mentioned_date, top_theme
    FROM (SELECT *, unnest({distinct_values("themes_v1")}) AS top_theme FROM announced)
    GROUP BY mentioned_date, top_theme
    QUALIFY row_number() OVER (PARTITION BY mentioned_date ORDER BY count(DISTINCT doc_id) DESC, top_theme) = 1
)
SELECT mentioned_date, count(DISTINCT doc_id) AS documents, min(published_at) AS first_announced, top_theme
FROM announced LEFT JOIN leading_themes USING (mentioned_date)
GROUP BY ALL
"""
