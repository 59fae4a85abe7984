"""DuckDB reference queries for the quote reports."""

from newsgraph.functions.fragments_sql import distinct_values

_QUOTES = distinct_values("quotations", "quote_text")

QUOTE_ATTRIBUTION_SQL = """
SELECT record_id, doc_id, quote_no, q.quote_text, best.person AS speaker, best.gap::INTEGER AS gap_chars
FROM (
    SELECT *, list_sort(list_filter(
        list_transform(persons_v2, lambda p, i: {gap: q.char_offset::BIGINT - p.char_offset, i: i, person: p.person}),
        lambda c: c.gap BETWEEN 0 AND 500 AND c.person <> ''
    ))[1] AS best
    FROM (
        SELECT record_id, doc_id, persons_v2, unnest(quotations) AS q,
               generate_subscripts(quotations, 1)::INTEGER AS quote_no
        FROM articles
    )
    WHERE q.quote_text <> ''
)
"""

QUOTE_SPREAD_SQL = f"""
SELECT quote_text, count(DISTINCT source_name) AS sources, count(DISTINCT nullif(doc_id, '')) AS documents,
       min(published_at) AS first_seen, max(published_at) AS last_seen,
       first(source_name ORDER BY published_at, source_name) AS first_source,
       count(DISTINCT source_name) FILTER (published_at <= earliest + INTERVAL 24 HOUR) AS sources_first_day
FROM (
    SELECT *, min(published_at) OVER (PARTITION BY quote_text) AS earliest
    FROM (SELECT source_name, doc_id, published_at, unnest({_QUOTES}) AS quote_text FROM articles)
    WHERE published_at IS NOT NULL AND source_name <> ''
)
GROUP BY quote_text
HAVING sources >= 2
"""

STORY_CLUSTERS_SQL = f"""
WITH RECURSIVE carried AS (
    SELECT DISTINCT doc_id, unnest({_QUOTES}) AS quote_text FROM articles WHERE doc_id <> ''
), ties AS (
    SELECT DISTINCT a.quote_text, b.quote_text AS other FROM carried a JOIN carried b USING (doc_id)
), reached(quote_text, origin) AS (
    SELECT quote_text, min(doc_id) FROM carried GROUP BY quote_text
    UNION
    SELECT other, origin FROM reached JOIN ties USING (quote_text)
)
SELECT doc_id, min(origin) AS story_id, count(*) OVER (PARTITION BY min(origin)) AS story_size
FROM carried JOIN (SELECT quote_text, min(origin) AS origin FROM reached GROUP BY quote_text) USING (quote_text)
GROUP BY doc_id
"""
