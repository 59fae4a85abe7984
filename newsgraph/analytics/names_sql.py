"""DuckDB reference query for the alias table."""

RESOLVE_NAME_VARIANTS_SQL = r"""
WITH mentioned AS (
    SELECT 'person' AS kind, unnest(persons_v1) AS spelling, 0 AS vote FROM articles
    UNION ALL SELECT 'org', unnest(orgs_v1), 0 FROM articles
    UNION ALL SELECT 'person', unnest(persons_v2).person, 1 FROM articles
    UNION ALL SELECT 'org', unnest(orgs_v2).org, 1 FROM articles
    UNION ALL SELECT 'name', unnest(all_names).proper_name, 1 FROM articles
),
spellings AS (
    SELECT kind, spelling, count(*) AS mentions, sum(vote) AS votes,
           nfc_normalize(lower(replace(spelling, 'İ', 'i' || chr(775)))) AS folded,
           trim(regexp_replace(folded, '[\t-\r\x85\pZ]+', ' ', 'g')) AS name_key
    FROM mentioned GROUP BY kind, spelling
)
SELECT kind, spelling, name_key,
       first(spelling) OVER (PARTITION BY kind, name_key ORDER BY votes DESC, spelling) AS canonical_name,
       mentions, sum(mentions) OVER (PARTITION BY kind, name_key)::BIGINT AS entity_mentions
FROM spellings WHERE name_key <> ''
"""
