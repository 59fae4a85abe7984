"""DuckDB reference queries that define the expected output of the parsing jobs."""

from newsgraph.functions.fragments_sql import parse_integer, parse_timestamp

_NUMBER_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_double(text: str) -> str:
    is_numeric = f"regexp_full_match({text}, '(?i) *[+-]?({_NUMBER_PATTERN}|nan|inf|infinity) *')"
    return f"CASE WHEN {is_numeric} THEN try_cast(trim({text}) AS DOUBLE) END"


def _parse_coordinate(text: str, precision: int) -> str:
    decimal_expr = (
        f"try_cast(try_cast(trim({text}) AS DECIMAL(38, 25)) AS DECIMAL(20, 7))"
    )
    return (
        f"CASE WHEN {text} = '' THEN 0::DECIMAL({precision}, 7) "
        f"WHEN regexp_full_match({text}, ' *[+-]?{_NUMBER_PATTERN} *') THEN try_cast({decimal_expr} AS DECIMAL({precision}, 7)) END"
    )


def _split_delimited(field_no: int, separator: str = ";") -> str:
    return f"string_split(nullif(f[{field_no}], ''), '{separator}')"


def _split_terminated(field_no: int) -> str:
    return f"{_split_delimited(field_no)}[:len({_split_delimited(field_no)}) - 1]"


def _parse_struct_list(
    items: str, separator: str, length_check: str, default: str, struct_fields: str
) -> str:
    """Build SQL that parses each item into a struct, using ``default`` if its part count fails ``length_check``."""
    parts = f"[string_split(if(len(string_split(x, '{separator}')) {length_check}, x, '{default}'), '{separator}') FOR x IN {items}]"
    return f"[{{{struct_fields}}} FOR p IN {parts}]"


def _parse_mentions(items: str, field_name: str) -> str:
    return _parse_struct_list(
        items,
        ",",
        "= 2",
        ",0",
        f"{field_name}: p[1], char_offset: {parse_integer('p[2]')}",
    )


def _place(start: int) -> str:
    place_type = parse_integer(f"p[{start}]")
    return f"place_type: {place_type}, full_name: p[{start + 1}], country_code: p[{start + 2}], adm1_code: p[{start + 3}]"


def _point_fields(start: int) -> str:
    latitude = _parse_coordinate(f"p[{start}]", 9)
    longitude = _parse_coordinate(f"p[{start + 1}]", 10)
    return f"latitude: {latitude}, longitude: {longitude}, feature_id: p[{start + 2}]"


def _find_last_tag(tag: str) -> str:
    elements = "string_split(trim(trim(f[27], '<'), '>'), '><')"
    return f"[x FOR x IN {elements} IF starts_with(x, '{tag}>') AND ends_with(x, '</{tag}')][-1]"


def _extract_tag_value(tag: str) -> str:
    return f"nullif(regexp_extract({_find_last_tag(tag)}, '>([^<>]*)', 1), '')"


def _tone_part(position: int) -> str:
    return f"if(f[16] = '', '0', string_split(f[16], ',')[{position}])"


_ID_PARTS = "string_split(if(f[1] = '', '0-0', f[1]), '-')"
_ID_NUMBER = f"regexp_replace({_ID_PARTS}[2], '^T', '')"
_COUNT_FIELDS = f"count_type: p[1], quantity: {parse_integer('p[2]', 'BIGINT')}, object_type: p[3], {_place(4)}, {_point_fields(8)}"
_COUNT_OFFSET = "coalesce(p[11], '0')"
_DATE_FIELDS = (
    f"resolution: {parse_integer('p[1]')}, month_no: {parse_integer('p[2]')}, day_no: {parse_integer('p[3]')}, "
    f"year_no: {parse_integer('p[4]')}, char_offset: {parse_integer('p[5]')}"
)
_QUOTATION_FIELDS = f"char_offset: {parse_integer('p[1]')}, quote_length: {parse_integer('p[2]')}, verb: p[3], quote_text: p[4]"
_AMOUNT_FIELDS = f"amount: {_parse_double('p[1]')}, object_text: p[2], char_offset: {parse_integer('p[3]')}"
_PLACE_MENTION_FIELDS = f"{_place(1)}, adm2_code: p[5], {_point_fields(6)}, char_offset: {parse_integer('p[9]')}"
_SCORE_PARTS = (
    f"[string_split(if(x = '', ':0', x), ':') FOR x IN {_split_delimited(18, ',')}]"
)

_COLUMN_EXPRESSIONS = {
    "record_id": f"""{{
        file_stamp: {parse_integer(f"{_ID_PARTS}[1]", "BIGINT")}, translingual: starts_with({_ID_PARTS}[2], 'T'),
        number_in_batch: {parse_integer(_ID_NUMBER)}
    }}""",
    "published_at": parse_timestamp("f[2]"),
    "source_kind": """CASE f[3] WHEN '1' THEN 'WEB' WHEN '2' THEN 'CITATIONONLY' WHEN '3' THEN 'CORE'
        WHEN '4' THEN 'DTIC' WHEN '5' THEN 'JSTOR' WHEN '6' THEN 'NONTEXTUALSOURCE' WHEN '_' THEN 'WEB'
        ELSE 'null' END""",
    "source_name": "f[4]",
    "doc_id": "f[5]",
    "counts_v1": _parse_struct_list(
        _split_terminated(6), "#", ">= 10", "#0##0######", _COUNT_FIELDS
    ),
    "counts_v2": _parse_struct_list(
        _split_terminated(7),
        "#",
        ">= 10",
        "#0##0######",
        f"{_COUNT_FIELDS}, char_offset: {parse_integer(_COUNT_OFFSET)}",
    ),
    "themes_v1": _split_terminated(8),
    "themes_v2": _parse_mentions(_split_terminated(9), "theme"),
    "locations_v1": _parse_struct_list(
        _split_delimited(10), "#", "= 7", "0######", f"{_place(1)}, {_point_fields(5)}"
    ),
    "locations_v2": _parse_struct_list(
        _split_delimited(11), "#", "= 9", "0########0", _PLACE_MENTION_FIELDS
    ),
    "persons_v1": _split_delimited(12),
    "persons_v2": _parse_mentions(_split_delimited(13), "person"),
    "orgs_v1": _split_delimited(14),
    "orgs_v2": _parse_mentions(_split_delimited(15), "org"),
    "tone": f"""{{
        tone: {_parse_double(_tone_part(1))}, positive_score: {_parse_double(_tone_part(2))},
        negative_score: {_parse_double(_tone_part(3))}, polarity: {_parse_double(_tone_part(4))},
        activity_density: {_parse_double(_tone_part(5))}, self_group_density: {_parse_double(_tone_part(6))},
        word_count: {parse_integer(_tone_part(7))}
    }}""",
    "date_mentions": _parse_struct_list(
        _split_delimited(17), "#", "= 5", "0#0#0#0#0", _DATE_FIELDS
    ),
    "scores": f"[{{dim_id: p[1], score: {_parse_double('p[2]')}}} FOR p IN {_SCORE_PARTS}]",
    "share_image": "nullif(f[19], '')",
    "related_images": _split_delimited(20),
    "social_images": _split_terminated(21),
    "social_videos": _split_terminated(22),
    "quotations": _parse_struct_list(
        _split_delimited(23, "#"), "|", "= 4", "0|0||", _QUOTATION_FIELDS
    ),
    "all_names": _parse_mentions(_split_delimited(24), "proper_name"),
    "amounts": _parse_struct_list(
        _split_terminated(25), ",", "= 3", "0,,0", _AMOUNT_FIELDS
    ),
    "translation_info": f"""{{
        source_lang: CASE WHEN len({_split_delimited(26)}) = 2 THEN 'srclc: ' || string_split({_split_delimited(26)}[1], ':')[2]
                          WHEN f[26] <> '' THEN '' END,
        engine: CASE WHEN len({_split_delimited(26)}) = 2 THEN 'eng: ' || string_split({_split_delimited(26)}[2], ':')[2] END
    }}""",
    "extras": f"""{{
        title: {_extract_tag_value("PAGE_TITLE")}, author: {_extract_tag_value("PAGE_AUTHORS")}, links: {_extract_tag_value("PAGE_LINKS")},
        amp_url: {_extract_tag_value("PAGE_ALTURL_AMP")}, mobile_url: {_extract_tag_value("PAGE_ALTURL_MOBILE")},
        pub_timestamp: {parse_timestamp(_extract_tag_value("PAGE_PRECISEPUBTIMESTAMP"))}
    }}""",
}

_SPLIT_LINES = "(SELECT *, string_split(line, chr(9)) AS f FROM feed_lines)"


def _build_parse_query(*columns: str) -> str:
    select_list = ", ".join(
        f"CASE WHEN len(f) = 27 THEN {_COLUMN_EXPRESSIONS[column]} END AS {column}"
        for column in columns
    )
    return f"SELECT line_id, {select_list} FROM {_SPLIT_LINES}"


PARSE_RECORDS_SQL = _build_parse_query(*_COLUMN_EXPRESSIONS)
PARSE_HEADER_FIELDS_SQL = _build_parse_query(
    "record_id", "published_at", "source_kind", "source_name", "doc_id"
)
PARSE_COUNTS_SQL = _build_parse_query("counts_v1", "counts_v2")
PARSE_THEMES_SQL = _build_parse_query("themes_v1", "themes_v2")
PARSE_LOCATIONS_SQL = _build_parse_query("locations_v1", "locations_v2")
PARSE_NAMED_ENTITIES_SQL = _build_parse_query(
    "persons_v1", "persons_v2", "orgs_v1", "orgs_v2", "all_names"
)
PARSE_TONE_AND_SCORES_SQL = _build_parse_query("tone", "scores")
PARSE_DATES_AND_AMOUNTS_SQL = _build_parse_query("date_mentions", "amounts")
PARSE_MEDIA_LINKS_SQL = _build_parse_query(
    "share_image", "related_images", "social_images", "social_videos"
)
PARSE_QUOTATIONS_SQL = _build_parse_query("quotations")
PARSE_TRANSLATION_INFO_SQL = _build_parse_query("translation_info")
PARSE_PAGE_EXTRAS_SQL = _build_parse_query("extras")


def _has_null_field(column: str, *fields: str) -> str:
    return f"len([1 FOR e IN {column} IF {' OR '.join(f'e.{field} IS NULL' for field in fields)}]) > 0"


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, field_no, if(field_no = 0, 'field_count', 'bad_value') AS reason, file_name, line
FROM (
    SELECT line_id, file_name, line, unnest(CASE WHEN len(f) <> 27 THEN [0] ELSE [
        if(record_id.file_stamp IS NULL OR record_id.number_in_batch IS NULL, 1, NULL),
        if(published_at IS NULL, 2, NULL),
        if({_has_null_field("counts_v1", "quantity", "place_type", "latitude", "longitude")}, 6, NULL),
        if({_has_null_field("counts_v2", "quantity", "place_type", "latitude", "longitude", "char_offset")}, 7, NULL),
        if({_has_null_field("themes_v2", "char_offset")}, 9, NULL),
        if({_has_null_field("locations_v1", "place_type", "latitude", "longitude")}, 10, NULL),
        if({_has_null_field("locations_v2", "place_type", "latitude", "longitude", "char_offset")}, 11, NULL),
        if({_has_null_field("persons_v2", "char_offset")}, 13, NULL),
        if({_has_null_field("orgs_v2", "char_offset")}, 15, NULL),
        if(list_count([tone.tone, tone.positive_score, tone.negative_score, tone.polarity, tone.activity_density,
                       tone.self_group_density, tone.word_count]) < 7, 16, NULL),
        if({_has_null_field("date_mentions", "resolution", "month_no", "day_no", "year_no", "char_offset")}, 17, NULL),
        if({_has_null_field("scores", "score")}, 18, NULL),
        if({_has_null_field("quotations", "char_offset", "quote_length")}, 23, NULL),
        if({_has_null_field("all_names", "char_offset")}, 24, NULL),
        if({_has_null_field("amounts", "amount", "char_offset")}, 25, NULL),
        if(len({_split_delimited(26)}) = 2 AND len([x FOR x IN {_split_delimited(26)} IF contains(x, ':')]) < 2, 26, NULL),
        if({_find_last_tag("PAGE_PRECISEPUBTIMESTAMP")} IS NOT NULL AND extras.pub_timestamp IS NULL, 27, NULL)
    ] END) AS field_no
    FROM {_SPLIT_LINES} JOIN ({PARSE_RECORDS_SQL}) USING (line_id)
)
WHERE field_no IS NOT NULL
"""
