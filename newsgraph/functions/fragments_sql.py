"""DuckDB SQL fragments shared by the ``*_sql`` modules, whose reference queries the tests compare jobs against."""

DAY = "(published_at AT TIME ZONE 'UTC')::DATE"
WEEK = f"date_trunc('week', {DAY})::DATE"
FINITE_TONE = "CASE WHEN isfinite(tone.tone) THEN tone.tone END"
IS_POINT = "abs(p.latitude) <= 90 AND abs(p.longitude) <= 180 AND (p.latitude <> 0 OR p.longitude <> 0)"


def parse_timestamp(text: str) -> str:
    """Build SQL that parses a 14-digit UTC timestamp, returning null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{14}}') AND {text} NOT LIKE '0000%' "
        f"THEN try_strptime({text}, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC' END"
    )


def parse_integer(text: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that parses an optionally signed integer, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS {sql_type}) END"


def distinct_values(column: str, field: str | None = None) -> str:
    """Build SQL for the distinct non-empty values in a list of strings, or in one field of a list of structs."""
    value = f"e.{field}" if field else "e"
    return f"list_distinct([{value} FOR e IN {column} IF {value} <> ''])"


def record_files(table: str) -> str:
    """Build a subquery that filters a table to record files and derives timestamp and family from the file name."""
    return f"""(
        SELECT *, file_name[:14] AS stamp, {parse_timestamp("file_name[:14]")} AS stamp_ts,
               file_name[15:] = '.translation.kg.csv' AS translated,
               if(file_name[15:] = '.kg.csv', 'eng', 'translingual') AS family
        FROM {table}
        WHERE file_name[15:] IN ('.kg.csv', '.translation.kg.csv') AND {parse_timestamp("file_name[:14]")} IS NOT NULL
    )"""


# CTEs: articles with a row number to distinguish duplicates, and one row per non-empty mention.
MENTIONS = """
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM articles),
mentions AS (
    SELECT * FROM (
        SELECT row_no, 'person' AS kind, m.person AS term, m.char_offset FROM numbered, unnest(persons_v2) t(m)
        UNION ALL SELECT row_no, 'org', m.org, m.char_offset FROM numbered, unnest(orgs_v2) t(m)
        UNION ALL SELECT row_no, 'theme', m.theme, m.char_offset FROM numbered, unnest(themes_v2) t(m)
        UNION ALL SELECT row_no, 'place', m.full_name, m.char_offset FROM numbered, unnest(locations_v2) t(m)
        UNION ALL SELECT row_no, 'name', m.proper_name, m.char_offset FROM numbered, unnest(all_names) t(m)
    ) WHERE term <> ''
)"""
