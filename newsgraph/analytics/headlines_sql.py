"""DuckDB reference query for the headline history."""

DOCUMENT_HISTORY_SQL = """
WITH seen AS (
    SELECT doc_id, published_at, min(extras.title) AS title FROM articles
    WHERE published_at IS NOT NULL AND doc_id <> '' AND extras.title <> ''
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY published_at)
              - row_number() OVER (PARTITION BY doc_id, title ORDER BY published_at) AS run
    FROM seen
)
SELECT doc_id, (row_number() OVER in_order)::INTEGER AS version_no, title, valid_from,
       lead(valid_from) OVER in_order AS valid_to, sightings
FROM (SELECT doc_id, title, run, min(published_at) AS valid_from, count(*) AS sightings FROM runs GROUP BY ALL)
WINDOW in_order AS (PARTITION BY doc_id ORDER BY valid_from)
"""
