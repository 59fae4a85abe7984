"""Wire formats for the 27 fields of a feed line.

Each format takes a raw field's Spark SQL expression and declared type, and returns Spark SQL for the typed value.
Null input always yields null. Malformed input never raises: a list element with the wrong number of parts becomes
the default element, and an unparseable number or timestamp becomes null, which :func:`parse_error_predicate` detects.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from newsgraph.functions.literals import default_value, read_value
from newsgraph.functions.values import bind_once
from newsgraph.schema import INT, LONG, RECORD_SCHEMA

# Maps the codes in the third field to source kinds.
SOURCE_KINDS = {
    "1": "WEB",
    "2": "CITATIONONLY",
    "3": "CORE",
    "4": "DTIC",
    "5": "JSTOR",
    "6": "NONTEXTUALSOURCE",
    "_": "WEB",
}
UNKNOWN_SOURCE_KIND = "null"

# Maps each ``extras`` struct field to its tag in the last field of the line.
PAGE_TAGS = {
    "title": "PAGE_TITLE",
    "author": "PAGE_AUTHORS",
    "links": "PAGE_LINKS",
    "amp_url": "PAGE_ALTURL_AMP",
    "mobile_url": "PAGE_ALTURL_MOBILE",
    "pub_timestamp": "PAGE_PRECISEPUBTIMESTAMP",
}

# Prefixes included in the stored values of the ``translation_info`` fields.
TRANSLATION_LABELS = {"source_lang": "srclc: ", "engine": "eng: "}


def _split(expr: str, separator: str) -> str:
    pattern = separator.replace("|", r"\\|")
    return f"split({expr}, '{pattern}')"


def _struct_sql(field_exprs: Mapping[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
        + ")"
    )


def _default_struct_sql(kind: StructType) -> str:
    return _struct_sql({field.name: default_value(field.dataType) for field in kind})


@dataclass(frozen=True)
class StringListFormat:
    """A delimited list of strings. If ``closed``, a trailing separator is expected and any text after it is dropped."""

    separator: str = ";"
    closed: bool = False

    def __call__(self, raw: str, kind: DataType) -> str:
        array_sql = _split(raw, self.separator)
        if self.closed:
            array_sql = bind_once(
                "parts", array_sql, "slice(parts, 1, size(parts) - 1)"
            )
        return f"CASE WHEN {raw} <> '' THEN {array_sql} END"


@dataclass(frozen=True)
class StructListFormat:
    """A list of structs whose fields appear in schema order, delimited by ``inner``.

    Each element must have exactly one part per field, unless ``at_least`` is set: then extra parts are ignored and
    fields beyond that count are optional.
    """

    pieces: StringListFormat
    inner: str
    at_least: int | None = None

    def __call__(self, raw: str, kind: ArrayType) -> str:
        element_type = kind.elementType
        field_exprs = {}
        for position, field in enumerate(element_type):
            value_sql = read_value(f"parts[{position}]", field.dataType)
            if self.at_least is not None and position >= self.at_least:
                value_sql = f"if(size(parts) > {position}, {value_sql}, {default_value(field.dataType)})"
            field_exprs[field.name] = value_sql
        has_valid_size = (
            f"size(parts) = {len(element_type)}"
            if self.at_least is None
            else f"size(parts) >= {self.at_least}"
        )
        split_elements = f"transform({self.pieces(raw, kind)}, piece -> {_split('piece', self.inner)})"
        return f"transform({split_elements}, parts -> if({has_valid_size}, {_struct_sql(field_exprs)}, {_default_struct_sql(element_type)}))"


def _parse_record_id(raw: str, kind: StructType) -> str:
    is_translingual = "startswith(get(parts, 1), 'T')"
    field_exprs = {
        "file_stamp": read_value("parts[0]", LONG),
        "translingual": is_translingual,
        "number_in_batch": read_value(
            f"substring(get(parts, 1), if({is_translingual}, 2, 1))", INT
        ),
    }
    parsed_sql = bind_once("parts", _split(raw, "-"), _struct_sql(field_exprs))
    return f"CASE WHEN {raw} <> '' THEN {parsed_sql} WHEN {raw} = '' THEN {_default_struct_sql(kind)} END"


def _parse_source_kind(raw: str, kind: DataType) -> str:
    when_clauses = " ".join(
        f"WHEN {raw} = '{code}' THEN '{name}'" for code, name in SOURCE_KINDS.items()
    )
    return (
        f"CASE {when_clauses} WHEN {raw} IS NOT NULL THEN '{UNKNOWN_SOURCE_KIND}' END"
    )


def _parse_optional_text(raw: str, kind: DataType) -> str:
    return f"nullif({raw}, '')"


def _parse_tone(raw: str, kind: StructType) -> str:
    field_exprs = {
        field.name: read_value(f"get(parts, {i})", field.dataType)
        for i, field in enumerate(kind)
    }
    parsed_sql = bind_once("parts", _split(raw, ","), _struct_sql(field_exprs))
    return f"CASE WHEN {raw} <> '' THEN {parsed_sql} WHEN {raw} = '' THEN {_default_struct_sql(kind)} END"


def _parse_scores(raw: str, kind: ArrayType) -> str:
    score_sql = read_value("parts[1]", kind.elementType["score"].dataType)
    field_exprs = {
        "dim_id": "parts[0]",
        "score": f"CASE WHEN size(parts) > 1 THEN {score_sql} WHEN parts[0] = '' THEN 0D END",
    }
    split_elements = f"transform({StringListFormat(',')(raw, kind)}, piece -> {_split('piece', ':')})"
    fallback_sql = f"transform({split_elements}, parts -> {_struct_sql(field_exprs)})"
    # Fast path: this is by far the longest list, and validating the whole field nearly always avoids per-score checks.
    is_well_formed = rf"{raw} RLIKE '^(?:[^:,]*+:-?[0-9.]++(?:,(?!\\z)|\\z))++\\z'"
    fast_path_exprs = {
        "dim_id": "substring_index(piece, ':', 1)",
        "score": "try_cast(substring_index(piece, ':', -1) AS double)",
    }
    return f"if({is_well_formed}, transform({_split(raw, ',')}, piece -> {_struct_sql(fast_path_exprs)}), {fallback_sql})"


def _parse_translation_info(raw: str, kind: StructType) -> str:
    source_lang, engine = (
        f"concat('{prefix}', get({_split(f'parts[{position}]', ':')}, 1))"
        for position, prefix in enumerate(TRANSLATION_LABELS.values())
    )
    field_exprs = {
        "source_lang": f"CASE WHEN size(parts) = 2 THEN {source_lang} WHEN {raw} <> '' THEN '' END",
        "engine": f"CASE WHEN size(parts) = 2 THEN {engine} END",
    }
    return f"CASE WHEN {raw} IS NOT NULL THEN {bind_once('parts', _split(raw, ';'), _struct_sql(field_exprs))} END"


def _split_tags(raw: str) -> str:
    return _split(f"btrim(btrim({raw}, '<'), '>')", "><")


def _tag_predicate(tag: str) -> str:
    return f"piece -> startswith(piece, '{tag}>') AND endswith(piece, '</{tag}')"


def _parse_extras(raw: str, kind: StructType) -> str:
    tag_text_sql = "substring_index(substring_index(substring_index(piece, '>', 2), '>', -1), '<', 1)"
    field_exprs = {}
    for field in kind:
        matches_sql = f"transform(filter(parts, {_tag_predicate(PAGE_TAGS[field.name])}), piece -> {tag_text_sql})"
        value_sql = (
            f"CASE WHEN text <> '' THEN {read_value('text', field.dataType)} END"
        )
        field_exprs[field.name] = (
            f"try_element_at(transform({matches_sql}, text -> {value_sql}), -1)"
        )
    return f"CASE WHEN {raw} IS NOT NULL THEN {bind_once('parts', _split_tags(raw), _struct_sql(field_exprs))} END"


_DELIMITED_LIST = StringListFormat()
_TERMINATED_LIST = StringListFormat(closed=True)

FORMATS: dict[str, Callable[[str, DataType], str]] = {
    "record_id": _parse_record_id,
    "published_at": read_value,
    "source_kind": _parse_source_kind,
    "source_name": read_value,
    "doc_id": read_value,
    "counts_v1": StructListFormat(_TERMINATED_LIST, "#", at_least=10),
    "counts_v2": StructListFormat(_TERMINATED_LIST, "#", at_least=10),
    "themes_v1": _TERMINATED_LIST,
    "themes_v2": StructListFormat(_TERMINATED_LIST, ","),
    "locations_v1": StructListFormat(_DELIMITED_LIST, "#"),
    "locations_v2": StructListFormat(_DELIMITED_LIST, "#"),
    "persons_v1": _DELIMITED_LIST,
    "persons_v2": StructListFormat(_DELIMITED_LIST, ","),
    "orgs_v1": _DELIMITED_LIST,
    "orgs_v2": StructListFormat(_DELIMITED_LIST, ","),
    "tone": _parse_tone,
    "date_mentions": StructListFormat(_DELIMITED_LIST, "#"),
    "scores": _parse_scores,
    "share_image": _parse_optional_text,
    "related_images": _DELIMITED_LIST,
    "social_images": _TERMINATED_LIST,
    "social_videos": _TERMINATED_LIST,
    "quotations": StructListFormat(StringListFormat("#"), "|"),
    "all_names": StructListFormat(_DELIMITED_LIST, ","),
    "amounts": StructListFormat(_TERMINATED_LIST, ","),
    "translation_info": _parse_translation_info,
    "extras": _parse_extras,
}


def parse_field_sql(column: str, raw: str) -> str:
    """Return Spark SQL that parses the string expression ``raw`` into the record column ``column``."""
    return FORMATS[column](raw, RECORD_SCHEMA[column].dataType)


def _has_null_number(struct_expr: str, kind: StructType) -> str:
    return " OR ".join(
        f"{struct_expr}.{field.name} IS NULL"
        for field in kind
        if not isinstance(field.dataType, StringType)
    )


def parse_error_predicate(column: str, raw: str) -> str | None:
    """Return a SQL predicate that detects unparseable values in ``raw``, or ``None`` if ``column`` always parses."""
    data_type = RECORD_SCHEMA[column].dataType
    if column == "published_at":
        return "published_at IS NULL"
    if column == "translation_info":
        has_null_field = (
            "translation_info.source_lang IS NULL OR translation_info.engine IS NULL"
        )
        return f"{raw} <> '' AND ({has_null_field}) AND size({_split(raw, ';')}) = 2"
    if column == "extras":
        tag = PAGE_TAGS["pub_timestamp"]
        has_timestamp_tag = f"contains({raw}, '{tag}') AND exists({_split_tags(raw)}, {_tag_predicate(tag)})"
        return f"extras.pub_timestamp IS NULL AND {has_timestamp_tag}"
    if isinstance(data_type, StructType):
        return _has_null_number(column, data_type)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return f"exists({column}, element -> {_has_null_number('element', data_type.elementType)})"
    return None
