"""Generate small edge-case input tables. All test data, including the corrupted text, is synthetic.

Values are sampled from small pools so that ties, duplicates and shared names are common, and any value may be null.
"""

import math
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, StructType

from newsgraph.schema import RECORD_SCHEMA
from newsgraph.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, utc

START = utc(2024, 2, 20)

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_STRINGS = ["", " ", "a", "A", "～", "\U0001f600"]
PEOPLE = [
    "Ilvane Torquessa",
    "ilvane torquessa",
    "maëlith dravonne",
    *EDGE_CASE_STRINGS,
    *(f"Person {n}" for n in range(40)),
]
ORGS = ["Velmark Harbour Authority", "velmark harbour authority", *EDGE_CASE_STRINGS]
THEMES = [
    "HAZARD_FLOOD",
    "HAZARD_FLOOD_FLASH",
    "hazard_fire",
    "TRADE",
    "TRADE",
    "TRADE",
    "",
    "～",
    "\U0001f600",
]
QUOTES = (
    ["we'll mend the Selvane sea wall before the spring tide"] * 9
    + [""] * 20
    + [f"q{n}" for n in range(1500)]
)
LINKS = [
    "http://A.example/x",
    "HTTPS://www.b.example:80",
    "https://www.www.a.example?q",
    "ftp://c",
    "http://",
    "É",
]
DOUBLE_VALUES = [
    0.0,
    -0.0,
    1.5,
    -2.25,
    -2.25,
    7.0,
    3.125,
    -9.5,
    0.5,
    math.nan,
    math.inf,
    -math.inf,
]
TIMESTAMPS = [
    START + timedelta(hours=6 * step, microseconds=offset)
    for step in range(0, 90, 2)
    for offset in (0, 0, 1, -1)
]

VALUES_BY_COLUMN = {
    "file_stamp": [
        0,
        7,
        -1,
        20240230000000,
        20240301000000,
        20240301001500,
        20240312000000,
        20240311234500,
    ],
    "translingual": [True, False],
    "number_in_batch": range(6),
    "published_at": TIMESTAMPS,
    "pub_timestamp": TIMESTAMPS,
    "source_kind": ["WEB", "null", "", "CORE"],
    "source_name": ["a.example"] * 4
    + ["www.A.example", "b.example", "www.", "É.example", *EDGE_CASE_STRINGS],
    "doc_id": ["hot"] * 60 + EDGE_CASE_STRINGS * 4 + [f"doc {n}" for n in range(110)],
    "count_type": ["", "INJURED", "INJURED", "DETAINED"],
    "quantity": [0, -3, 5, 5, 2**63 - 1, 2**63 - 2],
    "full_name": [
        "Kirrowen",
        "Ostravel",
        "Port Selvane, Kirrowen",
        "",
        "～",
        "\U0001f600",
    ],
    "country_code": ["XA", "XA", "XB", "XC", "xa", ""],
    "latitude": [
        Decimal(text)
        for text in ["0", "0", "12.25", "12", "13.5", "-0.5", "90", "-90", "95"]
    ],
    "longitude": [
        Decimal(text) for text in ["0", "0", "41.1", "41", "42.3", "-180", "180", "200"]
    ],
    "themes_v1": THEMES,
    "theme": THEMES,
    "persons_v1": PEOPLE[:9],
    "person": PEOPLE[:3] * 3 + PEOPLE,
    "orgs_v1": ORGS,
    "org": ORGS,
    "proper_name": PEOPLE[:2] + ORGS[:4],
    "char_offset": [0, 10, 20, 30, 30, 500, 510, 511, 1030, -5, 2**31 - 1, -(2**31)],
    "word_count": [0, -1, 100, 100, 250, 2**31 - 1],
    "month_no": [0, 2, 3, 3, 13],
    "day_no": [0, 1, 1, 29, 30],
    "year_no": [0, 2023, 2024, 2024, 2024, 2100, 9999, 10000, 2**31 - 1],
    "dim_id": ["wc", "c8.19", "c1.1", "c1.1", "c1.2", "C2", "v19.1", ""],
    "share_image": ["https://img.pixcache.example/seawall.jpg", "", "x"],
    "related_images": ["https://img.pixcache.example/harbour.jpg", "", "x"],
    "social_images": ["https://pic.chirrup.example/p/tide", "", "x"],
    "social_videos": ["https://video.reelbay.example/embed/surge", "", "x"],
    "quote_text": QUOTES,
    "object_text": ["sacks of grain", "Sacks of grain", ""],
    "source_lang": [
        "srclc: fra",
        "srclc: ",
        "",
        "fra",
        "srclc: srclc: deu",
        None,
        None,
    ],
    "author": ["Odrin Fallowmere", "Odrin Fallowmere, Someone Else", ""],
    "links": [
        "",
        *LINKS,
        ";".join(LINKS),
        f"{LINKS[0]};{LINKS[0]}; {LINKS[1]}",
        "http://É.EXAMPLE#top",
        "httpſ://x",
    ],
}
VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "int": [0, 1, 2, 3],
    "double": DOUBLE_VALUES,
}

RAW_INTEGERS = ["7"] * 40 + [
    "0",
    "-3",
    "+4",
    " 9 ",
    "007",
    "",
    "x",
    "1.0",
    "1e3",
    "1_0",
    "4294967296",
    "9" * 20,
    "٣",
    "-",
]
RAW_FLOATS = ["2.5"] * 50 + [
    *[
        "-0.00000005",
        "12.12345675",
        "95",
        "100.5",
        "1000",
        "99.99999995",
        " 1e1 ",
        "2.5E-3",
        ".5",
        "5.",
        "",
        " ",
    ],
    *["NaN", "-inf", "+Infinity", "1d", "2f", "0x1p3", "n/a", "1,5", "1e", "١٢"],
]
RAW_TIMESTAMPS = ["20240301000000"] * 12 + [
    "20240229235959",
    "20230229000000",
    "20240301240000",
    "2024030100000",
    "",
    "0" * 14,
]
RAW_TEXTS = ["Anna Berg"] * 6 + [
    "",
    " é ",
    'say "x"',
    "a,b",
    "a;b",
    "a#b",
    "a|b",
    "a:b",
    "\\",
    "\U0001f600",
    " ",
]
FILE_NAMES = [
    *(
        f"{stamp}.kg.csv"
        for stamp in [
            20240301000000,
            20240301000030,
            20240301001500,
            20240301010000,
            20240312000000,
        ]
    ),
    *(
        f"{stamp}.translation.kg.csv"
        for stamp in [20240301000000, 20240311234500, 20240312000000, 20240312180000]
    ),
    *[
        "20240215120000.kg.csv",
        "20240230000000.kg.csv",
        "20240313000000.KG.CSV",
        ".20240301000000.kg.csv",
        "notes.csv",
    ],
]
MISSING_FILE_NAME = "20240312001500.kg.csv"


def _generate_value(rng, name, data_type):
    if rng.random() < 0.06:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _generate_value(rng, field.name, field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _generate_value(rng, name, data_type.elementType)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 7]))
        ]
    return rng.choice(
        VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[data_type.simpleString()]
    )


def _generate_articles(rng, count):
    rows = [_generate_value(rng, "record", RECORD_SCHEMA) or {} for _ in range(count)]
    return rows + rows[: count // 10]


def _generate_raw_line(rng, file_name):
    def make_value(type_code):
        return rng.choice(
            {"t": RAW_TEXTS, "i": RAW_INTEGERS, "r": RAW_FLOATS}[type_code]
        )

    def make_struct(type_codes, field_sep):
        type_codes = rng.choice(
            [type_codes] * 12 + [type_codes[:-1], type_codes + "i", ""]
        )
        return field_sep.join(map(make_value, type_codes))

    def make_array(type_codes, field_sep="", element_sep=";"):
        elements = [
            make_struct(type_codes, field_sep)
            for _ in range(rng.choice([0, 0, 0, 1, 1, 3]))
        ]
        return element_sep.join(elements) + rng.choice(["", element_sep])

    def make_tag():
        name = rng.choice(
            [
                "TITLE",
                "AUTHORS",
                "LINKS",
                "ALTURL_AMP",
                "ALTURL_MOBILE",
                "PRECISEPUBTIMESTAMP",
                "title",
            ]
        )
        text = rng.choice(
            RAW_TIMESTAMPS
            if "TIME" in name
            else [*RAW_TEXTS, "p<i>q", "a>b", ">x", "&amp;", "<b>x</b>"]
        )
        return rng.choice(
            [f"<PAGE_{name}>{text}</PAGE_{name}>"] * 9
            + [f"<PAGE_{name}>{text}", "<", ">", " "]
        )

    matching_id = f"{file_name[:14]}-{'T' if 'translation' in file_name else ''}{rng.randrange(6)}"
    edge_case_ids = [
        "",
        "7",
        "-",
        "x-1",
        "20240301001500-TT1",
        "20240301001500-2-3",
        " 20240301001500-2",
        "0" * 14 + "-0",
    ]
    fields = [
        rng.choice(
            [matching_id] * 16
            + edge_case_ids
            + ["20240312000000-T1x", "20240301001500-", "020240301001500-1"]
        ),
        rng.choice(RAW_TIMESTAMPS),
        rng.choice(["1", "2", "3", "4", "5", "6", "_", "", "9", " 1"]),
        make_value("t"),
        make_value("t"),
        make_array("titittt" + "rrt", "#"),
        make_array("titittt" + "rrti", "#"),
        make_array("t"),
        make_array("ti", ","),
        make_array("ittt" + "rrt", "#"),
        make_array("itttt" + "rrti", "#"),
        *[make_array("t"), make_array("ti", ",")] * 2,
        make_struct("rrrrrri", ","),
        make_array("iiiii", "#"),
        make_array("tr", ":", ","),
        *[make_array("t") for _ in range(4)],
        make_array("iitt", "|", "#"),
        make_array("ti", ","),
        make_array("rti", ","),
        rng.choice(
            [
                "",
                "",
                "srclc:fra;eng:MT-FRA 2.1",
                "srclc:fra;eng:MT;",
                "a:b:c;d:",
                "fra;eng:x",
                ";",
                "x",
            ]
        ),
        "".join(make_tag() for _ in range(rng.randrange(5))),
    ]
    return "\t".join(rng.choice([fields] * 20 + [fields[:-1], [*fields, ""], [""]]))


def _generate_feed_lines(rng, count):
    file_lines = [
        (name, _generate_raw_line(rng, name))
        for name in rng.choices([*FILE_NAMES[1:], MISSING_FILE_NAME], k=count)
    ]
    if count:
        valid_line = "\t".join(["20240302000000-1", "20240302000000", *[""] * 25])
        file_lines += [
            (FILE_NAMES[0], "only a cut line"),
            *[("20240302000000.kg.csv", line) for line in (valid_line, "")],
        ]
    file_lines += file_lines[: count // 10]
    return [
        {"line_id": -7 * index, "file_name": name, "line": line}
        for index, (name, line) in enumerate(file_lines)
    ]


def _generate_ledger_entry(rng, file_name):
    return {
        "file_name": file_name,
        "file_stamp": rng.choice([file_name[:14], "x"]),
        "translingual": rng.random() < 0.5,
        "file_ts": rng.choice([START, START, START - timedelta(seconds=1)]),
        "downloaded_at": rng.choice(TIMESTAMPS[:4]),
        "loaded_at": START + timedelta(seconds=rng.choice([-1.5, 900, 900.000001])),
        "size_mb": Decimal(rng.choice(["0", "999999999999.999999"])),
        "total_rows": rng.choice([0, 20, 21]),
    }


def _generate_listing_lines(rng, count):
    stamps = [
        20240209234500,
        20240210000000,
        20240229234500,
        20240312180000,
        20240312181000,
        20240313000000,
    ]
    names = FILE_NAMES + [
        f"{stamp}{suffix}"
        for stamp in stamps
        for suffix in (".kg.csv", ".translation.kg.csv", ".x")
    ]
    line_templates = [
        "1 ab {}",
        "1 ab {}",
        "  {}",
        "{}",
        "1  ab {}",
        "1 ab {} ",
        "1 ab {} ",
        "",
    ]
    url_templates = [
        "http://a.example/{}.zip",
        "/{}.zip",
        "{}.zip",
        "http://a.example/x{}.zip",
        "http://a.example/{}",
    ]
    return [
        {
            "line_id": line_id,
            "list_name": rng.choice(["master", "master", "last_update", "other"]),
            "line": rng.choice(line_templates).format(
                rng.choice(url_templates).format(rng.choice(names))
            ),
        }
        for line_id in range(count)
    ]


def write_edge_case_tables(folder, rows, seed=7):
    """Write all input tables as Parquet. The two large tables get about ``rows`` rows; 0 leaves all tables empty."""
    rng = random.Random(seed)
    header = "c1.2\t1\t2\tType\tLanguage\tDictionary\tDimension\tCitation"
    codebook = [
        header,
        "",
        "c1.1\tx\t1\t\t\t\t\t",
        'c1.1\t 1\t+1\tCOUNT\teng\t"A\t b \t',
    ]
    codebook += ["c1.1\t1\t1\tVALUE\t\tB\tc\t", header, "c8.19\t1\t1\t\t\t\t"]
    codebook += ["v19.1\t4294967296\t1\t\t\t\t\t", "wc\t1\t1\t\t\t\t\t\t", ""]
    terms = {
        "person": PEOPLE[:5],
        "org": ORGS,
        "theme": THEMES,
        "place": VALUES_BY_COLUMN["full_name"],
        "name": ORGS,
    }
    kinds = rng.choices([*terms, *terms, *terms, "other", None], k=60)
    tables = {
        "articles": _generate_articles(rng, rows),
        "feed_lines": _generate_feed_lines(rng, rows),
        "landed_files": [
            {
                "file_name": name,
                "size_bytes": [1, 412_345_678, 5, 0][index % 4],
                "modified_at": rng.choice(TIMESTAMPS),
            }
            for index, name in enumerate(FILE_NAMES)
        ],
        "load_ledger": [
            _generate_ledger_entry(rng, name)
            for name in [FILE_NAMES[3], FILE_NAMES[5], "gone", MISSING_FILE_NAME]
        ],
        "ledger_staging": [
            _generate_ledger_entry(rng, name)
            for name in rng.choices(FILE_NAMES[2:8], k=90)
        ],
        "feed_listing": _generate_listing_lines(rng, 5 * rows),
        "codebook_lines": [
            {"line_id": index - 3, "line": line} for index, line in enumerate(codebook)
        ][::-1],
        "saved_searches": [
            {
                "search_id": rng.randrange(30),
                "kind": kind,
                "term": rng.choice([*terms.get(kind, ORGS), None]),
            }
            for kind in kinds
        ]
        * 2,
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables[name] if rows else []),
            folder / f"{name}.parquet",
        )
    return str(folder)
