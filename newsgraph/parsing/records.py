"""Parse feed lines into records and quarantine malformed lines.

Parsing is a chain of projections: it needs no shuffle or Python worker, and only the columns that a job selects
are computed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.parsing.fields import parse_error_predicate, parse_field_sql
from newsgraph.schema import RECORD_SCHEMA
from newsgraph.sources.tables import Tables, read_table
from newsgraph.sources.versioned import publish

FIELD_COUNT = len(RECORD_SCHEMA)

# Sentinel field number for reporting a line with the wrong field count. Actual field numbers are 1-based.
WHOLE_LINE_FIELD_NO = 0


def has_all_fields() -> Column:
    """Return a predicate that checks whether ``line`` has exactly 27 fields."""
    return F.size(F.split("line", "\t")) == FIELD_COUNT


def _with_typed_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    raw_exprs = (
        f"CASE WHEN size(fields) = {FIELD_COUNT} THEN fields[{RECORD_SCHEMA.names.index(column)}] END AS raw_{column}"
        for column in columns
    )
    typed_exprs = (
        f"{parse_field_sql(column, f'raw_{column}')} AS {column}" for column in columns
    )
    return (
        lines.withColumn("fields", F.split("line", "\t"))
        .selectExpr("*", *raw_exprs)
        .selectExpr("*", *typed_exprs)
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Add record columns parsed from ``line``. All are null if the line does not have exactly 27 fields."""
    return _with_typed_fields(lines, columns).selectExpr(*lines.columns, *columns)


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Add all record columns and ``faulty_fields``, an array of the field numbers with parse errors."""
    error_predicates = {
        field_no: parse_error_predicate(column, f"raw_{column}")
        for field_no, column in enumerate(RECORD_SCHEMA.names, start=1)
    }
    error_cases = ", ".join(
        f"CASE WHEN {predicate} THEN {field_no} END"
        for field_no, predicate in error_predicates.items()
        if predicate
    )
    errors_sql = f"if(raw_record_id IS NULL, array({WHOLE_LINE_FIELD_NO}), array_compact(array({error_cases}))) AS faulty_fields"
    return _with_typed_fields(lines, RECORD_SCHEMA.names).selectExpr(
        *lines.columns, *RECORD_SCHEMA.names, errors_sql
    )


def has_bad_value() -> Column:
    """Return a predicate that matches validated lines with the correct field count but an unparseable value."""
    return F.exists("faulty_fields", lambda field_no: field_no != WHOLE_LINE_FIELD_NO)


def explode_parse_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per line and invalid field, adding ``field_no`` and ``reason``."""
    # With a plain explode, Spark would infer a filter on the array and reparse every line to evaluate it.
    return (
        validated_df.withColumn("field_no", F.explode_outer("faulty_fields"))
        .filter(F.col("field_no").isNotNull())
        .withColumn(
            "reason",
            F.when(F.col("field_no") == WHOLE_LINE_FIELD_NO, "field_count").otherwise(
                "bad_value"
            ),
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write and return all parse errors, each with the original line so that it can be repaired."""
    errors_df = explode_parse_errors(
        parse_and_validate_lines(read_table(spark, tables, "feed_lines", spread=True))
    )
    return publish(
        errors_df.select("line_id", "field_no", "reason", "file_name", "line").hint(
            "rebalance"
        ),
        output,
    )


def _parse_feed_lines(
    spark: SparkSession, tables: Tables, *columns: str, is_costly: bool = False
) -> DataFrame:
    return parse_lines(
        read_table(spark, tables, "feed_lines", spread=is_costly), columns
    ).drop("file_name", "line")


def parse_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line into all 27 typed columns."""
    return _parse_feed_lines(spark, tables, *RECORD_SCHEMA.names, is_costly=True)


def parse_header_fields(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's record ID, publication time, source kind, source name and document ID."""
    return _parse_feed_lines(
        spark,
        tables,
        "record_id",
        "published_at",
        "source_kind",
        "source_name",
        "doc_id",
    )


def parse_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's reported head counts and their locations."""
    return _parse_feed_lines(spark, tables, "counts_v1", "counts_v2")


def parse_themes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's theme codes and theme mentions with offsets."""
    return _parse_feed_lines(spark, tables, "themes_v1", "themes_v2", is_costly=True)


def parse_locations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's geocoded locations and location mentions with offsets."""
    return _parse_feed_lines(
        spark, tables, "locations_v1", "locations_v2", is_costly=True
    )


def parse_named_entities(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's people, organisations and other named entities."""
    return _parse_feed_lines(
        spark,
        tables,
        "persons_v1",
        "persons_v2",
        "orgs_v1",
        "orgs_v2",
        "all_names",
        is_costly=True,
    )


def parse_tone_and_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's tone metrics and content-analysis scores."""
    return _parse_feed_lines(spark, tables, "tone", "scores", is_costly=True)


def parse_dates_and_amounts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's date mentions and numeric amounts."""
    return _parse_feed_lines(spark, tables, "date_mentions", "amounts")


def parse_media_links(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's sharing image, related images and embedded social images and videos."""
    return _parse_feed_lines(
        spark, tables, "share_image", "related_images", "social_images", "social_videos"
    )


def parse_quotations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's quotations with their offset, length and reporting verb."""
    return _parse_feed_lines(spark, tables, "quotations")


def parse_translation_info(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's source language and translation engine."""
    return _parse_feed_lines(spark, tables, "translation_info")


def parse_page_extras(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw line's page metadata: title, author, links, alternative URLs and publication timestamp."""
    return _parse_feed_lines(spark, tables, "extras", is_costly=True)
