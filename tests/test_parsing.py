"""The malformed lines in this module are synthetic test data."""

import math
from decimal import Decimal

import pytest

from newsgraph.parsing import codebook, codebook_sql, records, records_sql
from newsgraph.schema import RECORD_SCHEMA
from newsgraph.sources.tables import read_table
from newsgraph.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    make_feed_line,
    job_name,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    utc,
)

JOBS = [
    (records.parse_records, records_sql.PARSE_RECORDS_SQL),
    (records.parse_header_fields, records_sql.PARSE_HEADER_FIELDS_SQL),
    (records.parse_counts, records_sql.PARSE_COUNTS_SQL),
    (records.parse_themes, records_sql.PARSE_THEMES_SQL),
    (records.parse_locations, records_sql.PARSE_LOCATIONS_SQL),
    (records.parse_named_entities, records_sql.PARSE_NAMED_ENTITIES_SQL),
    (records.parse_tone_and_scores, records_sql.PARSE_TONE_AND_SCORES_SQL),
    (records.parse_dates_and_amounts, records_sql.PARSE_DATES_AND_AMOUNTS_SQL),
    (records.parse_media_links, records_sql.PARSE_MEDIA_LINKS_SQL),
    (records.parse_quotations, records_sql.PARSE_QUOTATIONS_SQL),
    (records.parse_translation_info, records_sql.PARSE_TRANSLATION_INFO_SQL),
    (records.parse_page_extras, records_sql.PARSE_PAGE_EXTRAS_SQL),
    (records.quarantine_bad_lines, records_sql.QUARANTINE_BAD_LINES_SQL),
    (codebook.load_codebook, codebook_sql.LOAD_CODEBOOK_SQL),
]

RAW_LOCATION = "1#Ostravel#XA#XA"
PARSED_COUNT = (
    "INJURED",
    13,
    "",
    1,
    "Ostravel",
    "XA",
    "XA",
    Decimal("39.828175"),
    Decimal("-98.5795"),
    "XA",
)
TIME_TAG = "<PAGE_PRECISEPUBTIMESTAMP>{}</PAGE_PRECISEPUBTIMESTAMP>"

# Each case is (column, raw field, expected value with structs as tuples, whether the field is flagged as invalid).
CASES = [
    ("record_id", "20240301001500-T12", (20240301001500, True, 12), False),
    ("record_id", "", (0, False, 0), False),
    ("record_id", "20240301", (20240301, None, None), True),
    ("record_id", "1-TT2-3", (1, True, None), True),
    ("published_at", "20240229235959", utc(2024, 2, 29, 23, 59, 59), False),
    ("published_at", "20230229000000", None, True),
    ("published_at", "20240301000060", None, True),
    ("published_at", "", None, True),
    ("source_kind", "_", "WEB", False),
    ("source_kind", "9", "null", False),
    ("doc_id", "", "", False),
    (
        "counts_v1",
        f"INJURED#13##{RAW_LOCATION}#39.828175#-98.5795#XA#more;",
        [PARSED_COUNT],
        False,
    ),
    ("counts_v1", "INJURED#13;", [("", 0, "", 0, "", "", "", 0, 0, "")], False),
    (
        "counts_v2",
        f"INJURED#13##{RAW_LOCATION}#39.828175#-98.5795#XA#77;",
        [(*PARSED_COUNT, 77)],
        False,
    ),
    (
        "counts_v2",
        f"INJURED#13##{RAW_LOCATION}#39.828175#-98.5795#XA;",
        [(*PARSED_COUNT, 0)],
        False,
    ),
    ("themes_v1", "A;B;", ["A", "B"], False),
    ("themes_v1", "A", [], False),
    ("themes_v1", "", None, False),
    ("themes_v2", "A, 7 ;B,x", [("A", 7)], False),
    ("themes_v2", "A,1.0;", [("A", None)], True),
    (
        "locations_v1",
        f"{RAW_LOCATION}###XA",
        [(1, "Ostravel", "XA", "XA", 0, 0, "XA")],
        False,
    ),
    (
        "locations_v1",
        f"{RAW_LOCATION}#100.5#100.5#",
        [(1, "Ostravel", "XA", "XA", None, Decimal("100.5"), "")],
        True,
    ),
    (
        "locations_v1",
        f"{RAW_LOCATION}#1e-99999999#-5e-8#",
        [(1, "Ostravel", "XA", "XA", 0, Decimal("-1e-7"), "")],
        False,
    ),
    ("persons_v1", "a;b;", ["a", "b", ""], False),
    ("persons_v2", "Berg, Jr,12;Berg,12", [("", 0), ("Berg", 12)], False),
    ("tone", "", (0, 0, 0, 0, 0, 0, 0), False),
    ("tone", "-6.5,1e1,-INF,1d", (-6.5, 10, -math.inf, None, None, None, None), True),
    (
        "date_mentions",
        "1#0#0#1999#1965;",
        [(1, 0, 0, 1999, 1965), (0, 0, 0, 0, 0)],
        False,
    ),
    ("scores", "wc:432,,c1:2:3", [("wc", 432), ("", 0), ("c1", 2)], False),
    ("scores", "wc:432,v1:-.5", [("wc", 432), ("v1", -0.5)], False),
    ("scores", "wc:432,", [("wc", 432), ("", 0)], False),
    ("scores", "wc:4.3.2", [("wc", None)], True),
    ("scores", "wc", [("wc", None)], True),
    ("scores", "17,:", [("17", None), ("", None)], True),
    ("share_image", "a;b", "a;b", False),
    ("social_videos", "http://v.example/1", [], False),
    ("quotations", "5|9||a;b,c#d", [(5, 9, "", "a;b,c"), (0, 0, "", "")], False),
    ("amounts", "4,sacks,1602;1,000,sacks,3;", [(4, "sacks", 1602), (0, "", 0)], False),
    (
        "translation_info",
        "srclc:fra;eng:MT-FRA 2.1",
        ("srclc: fra", "eng: MT-FRA 2.1"),
        False,
    ),
    ("translation_info", "srclc:fra;eng:MT;", ("", None), False),
    ("translation_info", "fra;x:y:z", (None, "eng: y"), True),
    ("translation_info", "", (None, None), False),
    ("extras", "", (None,) * 6, False),
    (
        "extras",
        "<PAGE_TITLE>a</PAGE_TITLE><PAGE_TITLE>p<i>q</PAGE_TITLE>",
        ("p", *(None,) * 5),
        False,
    ),
    (
        "extras",
        TIME_TAG.format("20240301231500"),
        (*(None,) * 5, utc(2024, 3, 1, 23, 15)),
        False,
    ),
    (
        "extras",
        TIME_TAG.format("20240301231500") + TIME_TAG.format("soon"),
        (None,) * 6,
        True,
    ),
]


def to_plain_value(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return (
        [to_plain_value(element) for element in value]
        if isinstance(value, list)
        else value
    )


@pytest.fixture(scope="module")
def checked_cases(spark):
    lines_df = spark.createDataFrame(
        [(make_feed_line(**{column: raw}),) for column, raw, _, _ in CASES],
        "line string",
    )
    return {
        row["line"]: row
        for row in collect_dicts(records.parse_and_validate_lines(lines_df))
    }


@pytest.mark.parametrize(("column", "raw", "expected", "faulty"), CASES)
def test_field_formats(checked_cases, column, raw, expected, faulty):
    row = checked_cases[make_feed_line(**{column: raw})]
    assert to_plain_value(row[column]) == expected
    assert row["faulty_fields"] == (
        [RECORD_SCHEMA.names.index(column) + 1] if faulty else []
    )


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_parsed_schema_matches_record_schema(spark, odd_dir):
    parsed_df = records.parse_records(spark, odd_dir).drop("line_id")
    assert parsed_df.schema.simpleString() == RECORD_SCHEMA.simpleString()


def test_wrong_field_count_yields_all_null_record(spark):
    lines_df = spark.createDataFrame(
        [("",), (make_feed_line() + "\t",), (make_feed_line()[:-1],)], "line string"
    )
    for row in collect_dicts(records.parse_and_validate_lines(lines_df)):
        assert [row[name] for name in RECORD_SCHEMA.names] == [None] * 27
        assert row["faulty_fields"] == [records.WHOLE_LINE_FIELD_NO]


def test_long_list_is_parsed_without_truncation(spark):
    line = make_feed_line(scores=",".join(f"c{i}:{i}" for i in range(50_000)))
    parsed_df = records.parse_lines(
        spark.createDataFrame([(line,)], "line string"), ["scores"]
    )
    assert collect_sorted_tuples(parsed_df.select("scores.score")) == [
        (list(range(50_000)),)
    ]


def test_has_all_fields_matches_delimiter_count(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "feed_lines").select(
        "line", records.has_all_fields()
    )
    assert all(
        is_complete == (line.count("\t") == 26)
        for line, is_complete in collect_sorted_tuples(lines_df)
    )


def test_each_line_is_split_once_and_unused_fields_are_not_parsed(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "feed_lines")
    assert (
        get_physical_plan(
            records.explode_parse_errors(records.parse_and_validate_lines(lines_df))
        ).count("split(line#")
        == 1
    )
    plan = get_physical_plan(records.parse_lines(lines_df).select("tone"))
    assert "PAGE_TITLE" not in plan and "Exchange" not in plan and "Python" not in plan


def test_codebook_is_published_and_invalid_lines_are_quarantined(spark, tmp_path):
    header = "\t".join(
        [
            "Variable",
            "DictionaryID",
            "DimensionID",
            "Type",
            "Language",
            "Name",
            "Name",
            "Citation",
        ]
    )
    path = tmp_path / "codebook.txt"
    path.write_text(
        "\n".join(
            [header, 'c1.1\t1\t1\tCOUNT\teng\t"Lexicon\tJoy\t', header, "c1.2\t1", ""]
        )
    )

    entries_df = codebook.publish_codebook(
        codebook.read_codebook_file(spark, str(path)), str(tmp_path / "out")
    )

    assert collect_sorted_tuples(
        entries_df.select("dim_id", "dictionary_name", "is_valid")
    ) == [
        ("c1.1", '"Lexicon', True),
        (None, None, False),
    ]
    assert collect_sorted_tuples(
        read_published(spark, str(tmp_path / "out/quarantine")).select("line")
    ) == [("c1.2\t1",)]
