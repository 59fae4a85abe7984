"""Parse and publish the codebook that describes the content-analysis dimensions in ``scores``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.literals import read_value
from newsgraph.reporting import report_totals
from newsgraph.schema import CODEBOOK_ENTRY_SCHEMA
from newsgraph.sources.filesystem import output_folder
from newsgraph.sources.tables import Tables, read_table
from newsgraph.sources.versioned import publish


def read_codebook_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a codebook file, adding a ``line_id`` that increases in read order."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line and any duplicates of it left by concatenating codebook files."""
    return lines.filter(
        F.col("line") != lines.agg(F.min_by("line", "line_id")).scalar()
    )


def parse_codebook(lines: DataFrame) -> DataFrame:
    """Add the eight typed columns (null if the field count is wrong) and an ``is_valid`` flag."""
    typed_exprs = (
        f"CASE WHEN size(fields) = {len(CODEBOOK_ENTRY_SCHEMA)} THEN {read_value(f'fields[{position}]', field.dataType)} END"
        f" AS {field.name}"
        for position, field in enumerate(CODEBOOK_ENTRY_SCHEMA)
    )
    return (
        lines.withColumn("fields", F.split("line", "\t"))
        .selectExpr(*lines.columns, *typed_exprs)
        .withColumn(
            "is_valid",
            F.col("dictionary_id").isNotNull() & F.col("dimension_id").isNotNull(),
        )
    )


def dimension_names(lines: DataFrame) -> DataFrame:
    """Return one row per ``dim_id`` with the value type and names from its first valid line."""
    names = F.struct("value_type", "dictionary_name", "dimension_name")
    return (
        parse_codebook(lines)
        .filter("is_valid")
        .groupBy("dim_id")
        .agg(F.min_by(names, "line_id").alias("names"))
        .select("dim_id", "names.*")
    )


def publish_codebook(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write the typed table to ``output``/entries and invalid lines to ``output``/quarantine; return the table."""
    output_dir = output_folder(lines.sparkSession, output)
    parsed_df = parse_codebook(drop_header_lines(lines))
    publish(
        parsed_df.filter(~F.col("is_valid")).select("line_id", "line"),
        output_dir.child("quarantine").uri,
    )
    entries = publish(parsed_df.drop("line"), output_dir.child("entries").uri)
    report_totals("Codebook", entries, lines=F.count("*"), valid=F.count_if("is_valid"))
    return entries


def load_codebook(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Load the raw codebook into a typed table with one row per line, quarantining the text of invalid lines."""
    return publish_codebook(read_table(spark, tables, "codebook_lines"), output)
