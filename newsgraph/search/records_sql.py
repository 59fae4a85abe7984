"""DuckDB reference queries that define the expected results of the record searches with default arguments."""

from newsgraph.functions.fragments_sql import IS_POINT


def _contains_any(column: str, field: str | None, *values: str) -> str:
    literals = ", ".join("'" + value.replace("'", "''") + "'" for value in values)
    return f"coalesce(len([1 FOR e IN {column} IF {f'e.{field}' if field else 'e'} IN ({literals})]) > 0, false)"


def _v1_or_v2_query(columns: str, in_v1: str, in_v2: str) -> str:
    return f"SELECT record_id, doc_id, {columns}, {in_v1} AS in_v1, {in_v2} AS in_v2 FROM articles WHERE in_v1 OR in_v2"


RECORDS_BY_PERSON_SQL = _v1_or_v2_query(
    "persons_v1, persons_v2",
    _contains_any("persons_v1", None, "ilvane torquessa", "maëlith dravonne"),
    _contains_any("persons_v2", "person", "Ilvane Torquessa"),
)

RECORDS_BY_THEME_SQL = _v1_or_v2_query(
    "themes_v1, themes_v2",
    _contains_any("themes_v1", None, "HAZARD_FLOOD"),
    _contains_any("themes_v2", "theme", "HAZARD_FLOOD"),
)

RECORDS_BY_ORG_SQL = _v1_or_v2_query(
    "orgs_v1, [e.org FOR e IN orgs_v2] AS org_names",
    _contains_any("orgs_v1", None, "velmark harbour authority"),
    _contains_any("orgs_v2", "org", "Velmark Harbour Authority"),
)

RECORDS_BY_COUNT_PLACE_SQL = _v1_or_v2_query(
    "counts_v1, counts_v2",
    _contains_any("counts_v1", "full_name", "Port Selvane, Selvane Coast, Ostravel"),
    _contains_any("counts_v2", "full_name", "Port Selvane, Selvane Coast, Ostravel"),
)

RECORDS_BY_LOCATION_SQL = f"""
SELECT record_id, doc_id, locations_v1, locations_v2 FROM articles WHERE {_contains_any("locations_v2", "full_name", "Kirrowen")}
"""

RECORDS_BY_AUTHOR_SQL = "SELECT record_id, doc_id, extras FROM articles WHERE extras.author = 'Odrin Fallowmere'"

RECORDS_BY_NAME_SQL = f"""
SELECT record_id, doc_id, all_names, tone.polarity FROM articles
WHERE {_contains_any("all_names", "proper_name", "Velmark Harbour Authority")}
"""

RECORDS_BY_QUOTATION_SQL = f"""
SELECT record_id, doc_id, quotations, tone.polarity FROM articles
WHERE {_contains_any("quotations", "quote_text", "we'll mend the Selvane sea wall before the spring tide")}
"""

RECORDS_BY_PLACES_AND_NAME_SQL = f"""
SELECT unnest(if({_contains_any("locations_v2", "full_name", "Kirrowen")}, ['one_place', 'two_places'], ['one_place']))
           AS search_name,
       record_id, doc_id, a.tone.tone, a.tone.polarity, [e.proper_name FOR e IN all_names] AS proper_names
FROM articles a
WHERE {_contains_any("locations_v2", "full_name", "Ostravel")} AND {_contains_any("all_names", "proper_name", "Ilvane Torquessa")}
"""

RECORDS_BY_MEDIA_LINK_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS media_kind, record_id, doc_id, {urls} AS urls, tone.polarity "
    f"FROM articles WHERE {_contains_any(urls, None, url)}"
    for kind, urls, url in [
        ("share_image", "[share_image]", "https://img.pixcache.example/seawall.jpg"),
        ("related_image", "related_images", "https://img.pixcache.example/harbour.jpg"),
        ("social_image", "social_images", "https://pic.chirrup.example/p/tide"),
        ("social_video", "social_videos", "https://video.reelbay.example/embed/surge"),
    ]
)

AMOUNTS_BY_OBJECT_SQL = f"""
SELECT record_id, doc_id, generate_subscripts(amounts, 1)::INTEGER AS amount_no,
       unnest(amounts).object_text AS object_text, unnest(amounts).amount AS amount, tone.polarity
FROM articles
WHERE {_contains_any("amounts", "object_text", "sacks of grain")}
"""

RECORDS_WITH_DIMENSION_SQL = f"""
SELECT DISTINCT record_id, doc_id, persons_v2, share_image, tone.tone FROM articles
WHERE {_contains_any("scores", "dim_id", "c8.19")}
"""

RECORDS_WITH_COLUMN_SQL = (
    "SELECT record_id, doc_id, counts_v2 FROM articles WHERE counts_v2 IS NOT NULL"
)

TRANSLATED_RECORDS_SQL = """
SELECT record_id, doc_id, translation_info.source_lang, translation_info.engine FROM articles
WHERE translation_info.source_lang IS NOT NULL
"""

RECORDS_NEAR_POINT_SQL = f"""
WITH places AS (
    SELECT row_no, record_id, doc_id, unnest(locations_v2) AS p, generate_subscripts(locations_v2, 1) AS place_no
    FROM (SELECT row_number() OVER () AS row_no, * FROM articles)
), points AS (
    SELECT *, 2 * 6371 * asin(sqrt(greatest(0, least(1,
        sin(radians(p.latitude - 12.25) / 2) ** 2
        + cos(radians(12.25)) * cos(radians(p.latitude)) * sin(radians(p.longitude - 41.1) / 2) ** 2
    )))) AS distance_km
    FROM places
    WHERE {IS_POINT}
)
SELECT record_id, doc_id, p.full_name AS nearest_place, distance_km,
       (count(*) OVER (PARTITION BY row_no))::INTEGER AS near_mentions
FROM points
WHERE distance_km <= 150
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance_km, place_no) = 1
"""
