"""DuckDB reference queries for the dimension reports."""

from newsgraph.parsing.codebook_sql import TYPED_CODEBOOK_LINES

MAX_SCORE_PER_DIMENSION_SQL = """
SELECT s.dim_id, max(s.score) AS highest_score FROM (SELECT unnest(scores) AS s FROM articles)
WHERE s.dim_id <> '' AND isfinite(s.score)
GROUP BY ALL
"""

NAMED_DIMENSION_RATES_SQL = f"""
WITH used AS (
    SELECT record_id.translingual, scores, sum(tone.word_count) OVER (PARTITION BY record_id.translingual) AS words
    FROM articles
    WHERE record_id.translingual IS NOT NULL AND tone.word_count > 0
), codebook AS (
    FROM {TYPED_CODEBOOK_LINES} WHERE is_valid QUALIFY line_id = min(line_id) OVER (PARTITION BY dim_id)
)
SELECT s.dim_id, translingual, value_type, dictionary_name, dimension_name, count(*) AS entries,
       avg(s.score) AS avg_score, 1000 * sum(s.score) / max(words) AS per_1000_words
FROM (SELECT translingual, words, unnest(scores) AS s FROM used) LEFT JOIN codebook ON codebook.dim_id = s.dim_id
WHERE s.dim_id <> '' AND isfinite(s.score)
GROUP BY ALL
"""

DIMENSION_TONE_CORRELATION_SQL = """
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, tone.tone AS t, tone.word_count, scores FROM articles
    WHERE isfinite(tone.tone) AND tone.word_count > 0
), rates AS (
    SELECT row_no, s.dim_id, sum(s.score) / max(word_count) AS rate
    FROM (SELECT row_no, word_count, unnest(scores) AS s FROM used)
    WHERE starts_with(s.dim_id, 'c') AND isfinite(s.score)
    GROUP BY ALL
), dense AS (
    SELECT dim_id, t, rate, coalesce(rate, 0) AS x
    FROM (SELECT row_no, t, unnest((SELECT list(DISTINCT dim_id) FROM rates)) AS dim_id FROM used)
    LEFT JOIN rates USING (row_no, dim_id)
)
SELECT dim_id, count(rate) AS records, if(min(x) < max(x) AND min(t) < max(t), corr(x, t), NULL) AS correlation
FROM dense
GROUP BY dim_id
"""
