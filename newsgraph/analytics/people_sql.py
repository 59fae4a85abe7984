"""DuckDB reference queries for the reports on people."""

from newsgraph.functions.fragments_sql import FINITE_TONE, distinct_values

_PEOPLE = distinct_values("persons_v2", "person")

_NETWORK_CTES = f"""
named AS (SELECT doc_id, persons_v2, orgs_v2, unnest({_PEOPLE}) AS person FROM articles WHERE doc_id <> ''),
covered AS (SELECT person, count(DISTINCT doc_id) AS n FROM named GROUP BY person),
edges AS MATERIALIZED (
    SELECT person, other, count(DISTINCT doc_id) AS weight
    FROM (SELECT doc_id, person, unnest({_PEOPLE}) AS other FROM named)
    WHERE person <> other
    GROUP BY person, other
    HAVING weight >= 2
),
nodes AS MATERIALIZED (
    SELECT person, count(*) AS neighbours, sum(weight) AS strength, max(weight) AS heaviest, count(*) OVER () AS size
    FROM edges
    GROUP BY person
)"""

PERSON_COOCCURRENCE_SQL = f"""
WITH {_NETWORK_CTES}
SELECT e.person AS person_a, other AS person_b, weight AS documents, a.n AS documents_a, b.n AS documents_b,
       weight / (a.n + b.n - weight) AS jaccard
FROM edges e JOIN covered a ON a.person = e.person JOIN covered b ON b.person = other
WHERE e.person < other
"""

PERSON_ORG_AFFINITY_SQL = f"""
WITH {_NETWORK_CTES}
SELECT person, (row_number() OVER (PARTITION BY person ORDER BY documents DESC, org))::INTEGER AS rank_no, org,
       documents, documents / n AS person_share
FROM (
    SELECT person, org, count(DISTINCT doc_id) AS documents
    FROM (SELECT doc_id, person, unnest({distinct_values("orgs_v2", "org")}) AS org FROM named)
    GROUP BY ALL
) JOIN covered USING (person)
WHERE documents >= 2
QUALIFY rank_no <= 3
"""

_PAGERANK_ITERATION = """,
ranks{next} AS MATERIALIZED (
    SELECT other AS person, 0.15 / max(size) + 0.85 * sum(influence * weight / strength) AS influence
    FROM edges JOIN ranks{last} USING (person) JOIN nodes USING (person)
    GROUP BY other
)"""

PERSON_INFLUENCE_SQL = f"""
WITH {_NETWORK_CTES},
ranks0 AS (SELECT person, 1 / size AS influence FROM nodes)
{"".join(_PAGERANK_ITERATION.format(last=i, next=i + 1) for i in range(20))}
SELECT person, neighbours, influence FROM nodes JOIN ranks20 USING (person)
"""

_LABEL_PROPAGATION_ITERATION = """,
labels{next} AS MATERIALIZED (
    SELECT other AS person, community FROM voters JOIN labels{last} USING (person)
    GROUP BY other, community
    QUALIFY row_number() OVER (PARTITION BY other ORDER BY sum(weight) DESC, community) = 1
)"""

PERSON_COMMUNITIES_SQL = f"""
WITH {_NETWORK_CTES},
voters AS MATERIALIZED (FROM edges UNION ALL SELECT person, person, heaviest FROM nodes),
labels0 AS (SELECT person, person AS community FROM nodes)
{"".join(_LABEL_PROPAGATION_ITERATION.format(last=i, next=i + 1) for i in range(10))}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels10
"""

PERSON_REACH_SQL = f"""
WITH RECURSIVE {_NETWORK_CTES},
reached(person, hops, reached_via) USING KEY (person) AS (
    SELECT person, 0, NULL::VARCHAR FROM nodes WHERE person = 'Ilvane Torquessa'
    UNION ALL
    SELECT other, min(hops) + 1, min(person) FROM reached JOIN edges USING (person)
    WHERE other NOT IN (SELECT person FROM recurring.reached)
    GROUP BY other
)
FROM reached
"""

COVERAGE_EPISODES_SQL = f"""
WITH seen AS (
    SELECT published_at, source_name, {FINITE_TONE} AS t, unnest({_PEOPLE}) AS person FROM articles
    WHERE published_at IS NOT NULL
), cut AS (
    SELECT *, published_at > lag(published_at) OVER in_order + INTERVAL 24 HOUR AS is_new
    FROM seen
    WINDOW in_order AS (PARTITION BY person ORDER BY published_at)
)
SELECT person, episode_no::INTEGER AS episode_no, min(published_at) AS started_at, max(published_at) AS ended_at,
       count(*) AS records, count(DISTINCT nullif(source_name, '')) AS sources, avg(t) AS avg_tone
FROM (SELECT *, 1 + count(*) FILTER (is_new) OVER (PARTITION BY person ORDER BY published_at) AS episode_no FROM cut)
GROUP BY ALL
"""
