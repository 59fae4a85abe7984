"""Entity resolution for spelling variants of person, organisation and other proper names."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.values import non_empty
from newsgraph.operators.lists import explode_by_kind
from newsgraph.operators.materialise import materialise
from newsgraph.operators.ranks import top_value_by_weight
from newsgraph.operators.skew import join_lookup
from newsgraph.sources.tables import Tables, read_articles
from newsgraph.sources.versioned import publish

# Array columns of names, keyed by entity kind. The feed's v1 columns are lowercased.
_NAME_COLUMNS = {
    "person_v1": "persons_v1",
    "person": "persons_v2.person",
    "org_v1": "orgs_v1",
    "org": "orgs_v2.org",
    "name": "all_names.proper_name",
}

# Exclude the four information separators, which Python treats as whitespace but Unicode does not.
_WHITESPACE = re.compile(r"[^\S\x1c-\x1f]+")


def _normalize_name(name_col: str) -> Column:
    """Lowercase, normalise to NFC, and collapse and trim whitespace. Uses a UDF because Spark has no NFC function."""

    @F.arrow_udf("string")
    def name_key(spellings: pa.Array) -> pa.Array:
        normalized = (
            unicodedata.normalize("NFC", text.lower()) for text in spellings.to_pylist()
        )
        return pa.array(
            [_WHITESPACE.sub(" ", text).strip(" ") for text in normalized], pa.string()
        )

    return name_key(F.make_valid_utf8(name_col))


def resolve_name_variants(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish the alias table, which maps each spelling to its entity's canonical name.

    Spellings of the same kind resolve to one entity if they differ only in case, whitespace or Unicode form. The
    canonical name is the most frequent spelling outside the lowercased v1 columns, with ties broken lexicographically.
    """
    counts = (
        explode_by_kind(
            read_articles(spark, tables, spread=True), _NAME_COLUMNS, "spelling"
        )
        .filter(non_empty("spelling"))
        .selectExpr(
            "substring_index(kind, '_', 1) AS kind",
            "spelling",
            "NOT endswith(kind, '_v1') AS has_case",
        )
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("mentions"), F.count_if("has_case").alias("votes"))
    )
    spellings = materialise(
        counts.withColumn("name_key", _normalize_name("spelling"))
    ).filter(non_empty("name_key"))
    entities = spellings.groupBy("kind", "name_key").agg(
        top_value_by_weight("spelling", "votes").alias("canonical_name"),
        F.sum("mentions").alias("entity_mentions"),
    )
    aliases = join_lookup(spellings, entities, ["kind", "name_key"])
    columns = (
        "kind",
        "spelling",
        "name_key",
        "canonical_name",
        "mentions",
        "entity_mentions",
    )
    return publish(aliases.select(*columns), output)
