"""Explicit schemas for the feed tables. All columns are nullable, and schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)
MEGABYTES = DecimalType(18, 6)


def struct(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


_PLACE_FIELDS = {
    "place_type": INT,
    "full_name": TEXT,
    "country_code": TEXT,
    "adm1_code": TEXT,
}
_POINT_FIELDS = {
    "latitude": DecimalType(9, 7),
    "longitude": DecimalType(10, 7),
    "feature_id": TEXT,
}
_COUNT_FIELDS = {
    "count_type": TEXT,
    "quantity": LONG,
    "object_type": TEXT,
    **_PLACE_FIELDS,
    **_POINT_FIELDS,
}

RECORD_ID_SCHEMA = struct(file_stamp=LONG, translingual=BOOLEAN, number_in_batch=INT)

TONE_SCHEMA = struct(
    tone=DOUBLE,
    positive_score=DOUBLE,
    negative_score=DOUBLE,
    polarity=DOUBLE,
    activity_density=DOUBLE,
    self_group_density=DOUBLE,
    word_count=INT,
)

# One column per tab-separated field of a feed line, in the same order.
RECORD_SCHEMA = struct(
    record_id=RECORD_ID_SCHEMA,
    published_at=TIME,
    source_kind=TEXT,
    source_name=TEXT,
    doc_id=TEXT,
    counts_v1=ArrayType(struct(**_COUNT_FIELDS)),
    counts_v2=ArrayType(struct(**_COUNT_FIELDS, char_offset=INT)),
    themes_v1=TEXT_ARRAY,
    themes_v2=ArrayType(struct(theme=TEXT, char_offset=INT)),
    locations_v1=ArrayType(struct(**_PLACE_FIELDS, **_POINT_FIELDS)),
    locations_v2=ArrayType(
        struct(**_PLACE_FIELDS, adm2_code=TEXT, **_POINT_FIELDS, char_offset=INT)
    ),
    persons_v1=TEXT_ARRAY,
    persons_v2=ArrayType(struct(person=TEXT, char_offset=INT)),
    orgs_v1=TEXT_ARRAY,
    orgs_v2=ArrayType(struct(org=TEXT, char_offset=INT)),
    tone=TONE_SCHEMA,
    date_mentions=ArrayType(
        struct(resolution=INT, month_no=INT, day_no=INT, year_no=INT, char_offset=INT)
    ),
    scores=ArrayType(struct(dim_id=TEXT, score=DOUBLE)),
    share_image=TEXT,
    related_images=TEXT_ARRAY,
    social_images=TEXT_ARRAY,
    social_videos=TEXT_ARRAY,
    quotations=ArrayType(
        struct(char_offset=INT, quote_length=INT, verb=TEXT, quote_text=TEXT)
    ),
    all_names=ArrayType(struct(proper_name=TEXT, char_offset=INT)),
    amounts=ArrayType(struct(amount=DOUBLE, object_text=TEXT, char_offset=INT)),
    translation_info=struct(source_lang=TEXT, engine=TEXT),
    extras=struct(
        title=TEXT,
        author=TEXT,
        links=TEXT,
        amp_url=TEXT,
        mobile_url=TEXT,
        pub_timestamp=TIME,
    ),
)

FEED_LINE_SCHEMA = struct(line_id=LONG, file_name=TEXT, line=TEXT)
LANDED_FILE_SCHEMA = struct(file_name=TEXT, size_bytes=LONG, modified_at=TIME)
LISTING_LINE_SCHEMA = struct(line_id=LONG, list_name=TEXT, line=TEXT)
CODEBOOK_LINE_SCHEMA = struct(line_id=LONG, line=TEXT)
SEARCH_CONDITION_SCHEMA = struct(search_id=LONG, kind=TEXT, term=TEXT)

DOWNLOAD_METRIC_SCHEMA = struct(
    file_name=TEXT,
    file_stamp=TEXT,
    file_ts=TIME,
    translingual=BOOLEAN,
    size_mb=MEGABYTES,
    downloaded_at=TIME,
)

FAILED_DOWNLOAD_SCHEMA = struct(file_name=TEXT, url=TEXT, error=TEXT, attempts=INT)

LEDGER_ENTRY_SCHEMA = struct(
    file_name=TEXT,
    file_stamp=TEXT,
    translingual=BOOLEAN,
    file_ts=TIME,
    downloaded_at=TIME,
    loaded_at=TIME,
    size_mb=MEGABYTES,
    total_rows=LONG,
)

CODEBOOK_ENTRY_SCHEMA = struct(
    dim_id=TEXT,
    dictionary_id=INT,
    dimension_id=INT,
    value_type=TEXT,
    language_code=TEXT,
    dictionary_name=TEXT,
    dimension_name=TEXT,
    citation=TEXT,
)
