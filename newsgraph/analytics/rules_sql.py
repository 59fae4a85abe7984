"""DuckDB reference query for theme association rules."""

from newsgraph.functions.fragments_sql import distinct_values

THEME_RULES_SQL = f"""
WITH items AS MATERIALIZED (
    SELECT basket, unnest(themes) AS theme
    FROM (SELECT row_number() OVER () AS basket, {distinct_values("themes_v1")} AS themes FROM articles)
), total AS (
    SELECT count(DISTINCT basket) FROM items
), twos AS (
    SELECT basket, x.theme AS a, y.theme AS b FROM items x JOIN items y USING (basket) WHERE x.theme < y.theme
), frequent AS MATERIALIZED (
    SELECT themes, count(*) AS n
    FROM (
        SELECT [theme] AS themes FROM items
        UNION ALL SELECT [a, b] FROM twos
        UNION ALL SELECT [a, b, theme]
        FROM (FROM twos QUALIFY count(*) OVER (PARTITION BY a, b) * 200 >= (FROM total)) JOIN items USING (basket)
        WHERE b < theme
    )
    GROUP BY themes
    HAVING n >= 5 AND n * 200 >= (FROM total)
), candidates AS (
    SELECT [t FOR t IN themes IF t <> consequent] AS antecedent, consequent, n
    FROM (SELECT *, unnest(themes) AS consequent FROM frequent)
)
SELECT antecedent, consequent, r.n AS baskets, r.n / a.n AS confidence, r.n / a.n / (c.n / (FROM total)) AS lift
FROM candidates r JOIN frequent a ON a.themes = antecedent JOIN frequent c ON c.themes = [consequent]
WHERE 2 * r.n >= a.n
"""
