"""Search queries that filter article records by the entities they mention.

Searches use exact matching on the full value, null arrays never match, and duplicate records are preserved. Each
search is a single scan of only the required columns. The default arguments are examples from the sample tables.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.geo import (
    distance_km,
    has_valid_coordinates,
    in_latitude_band,
    named_points,
)
from newsgraph.functions.values import null_safe_contains
from newsgraph.schema import RECORD_SCHEMA
from newsgraph.sources.tables import Tables, read_articles, register_views

# Maps each media kind to a SQL expression for the record's array of URLs.
MEDIA_LISTS = {
    "share_image": "array(share_image)",
    "related_image": "related_images",
    "social_image": "social_images",
    "social_video": "social_videos",
}

_EXAMPLE_LINKS = {
    "share_image": "https://img.pixcache.example/seawall.jpg",
    "related_image": "https://img.pixcache.example/harbour.jpg",
    "social_image": "https://pic.chirrup.example/p/tide",
    "social_video": "https://video.reelbay.example/embed/surge",
}
_EXAMPLE_PLACES = {"one_place": ("Ostravel",), "two_places": ("Ostravel", "Kirrowen")}
_EXAMPLE_STATEMENT = """
SELECT record_id, doc_id, locations_v1, locations_v2 FROM articles
WHERE array_contains(locations_v2.full_name, 'Kirrowen')
"""


def _find_records(
    spark: SparkSession, tables: Tables, condition: Column, *columns: Column | str
) -> DataFrame:
    return (
        read_articles(spark, tables)
        .filter(condition)
        .select("record_id", "doc_id", *columns)
    )


def _find_in_v1_or_v2(
    spark: SparkSession,
    tables: Tables,
    in_v1: Column,
    in_v2: Column,
    *columns: Column | str,
) -> DataFrame:
    return _find_records(
        spark,
        tables,
        in_v1 | in_v2,
        *columns,
        in_v1.alias("in_v1"),
        in_v2.alias("in_v2"),
    )


def _sort_matches(matches_df: DataFrame, sort_order: Column) -> DataFrame:
    """Sort the matches, rebalancing first so that range partition sampling does not repeat the scan.

    Ties are broken by document and partition ID, so heavily duplicated rows are still spread across tasks.
    """
    return matches_df.hint("rebalance").orderBy(
        sort_order, "doc_id", F.spark_partition_id()
    )


def _sort_by_polarity_desc(matches_df: DataFrame) -> DataFrame:
    return _sort_matches(matches_df, F.desc_nulls_last("polarity"))


def records_by_person(
    spark: SparkSession,
    tables: Tables,
    listed_names: Sequence[str] = ("ilvane torquessa", "maëlith dravonne"),
    mentioned_names: Sequence[str] = ("Ilvane Torquessa",),
) -> DataFrame:
    """Return records with any ``listed_names`` in the lower-case v1 person list or any ``mentioned_names`` in v2."""

    def contains_any(column: str, names: Sequence[str]) -> Column:
        return F.coalesce(F.arrays_overlap(column, F.lit(list(names))), F.lit(False))

    in_v1 = contains_any("persons_v1", listed_names)
    in_v2 = contains_any("persons_v2.person", mentioned_names)
    return _find_in_v1_or_v2(spark, tables, in_v1, in_v2, "persons_v1", "persons_v2")


def records_by_theme(
    spark: SparkSession, tables: Tables, theme: str = "HAZARD_FLOOD"
) -> DataFrame:
    """Return records tagged with ``theme`` in either version of the theme list."""
    in_v1 = null_safe_contains("themes_v1", theme)
    in_v2 = null_safe_contains("themes_v2.theme", theme)
    return _find_in_v1_or_v2(spark, tables, in_v1, in_v2, "themes_v1", "themes_v2")


def records_by_org(
    spark: SparkSession, tables: Tables, org: str = "Velmark Harbour Authority"
) -> DataFrame:
    """Return records that mention ``org`` (lower-cased for the v1 list), with all organisations they mention."""
    in_v1 = null_safe_contains("orgs_v1", org.lower())
    in_v2 = null_safe_contains("orgs_v2.org", org)
    return _find_in_v1_or_v2(
        spark, tables, in_v1, in_v2, "orgs_v1", F.col("orgs_v2.org").alias("org_names")
    )


def records_by_count_place(
    spark: SparkSession,
    tables: Tables,
    place: str = "Port Selvane, Selvane Coast, Ostravel",
) -> DataFrame:
    """Return records that report a head count at ``place`` in either version of the counts list."""
    in_v1 = null_safe_contains("counts_v1.full_name", place)
    in_v2 = null_safe_contains("counts_v2.full_name", place)
    return _find_in_v1_or_v2(spark, tables, in_v1, in_v2, "counts_v1", "counts_v2")


def records_by_location(
    spark: SparkSession, tables: Tables, place: str = "Kirrowen"
) -> DataFrame:
    """Return records that mention a location whose full name is ``place``."""
    return _find_records(
        spark,
        tables,
        null_safe_contains("locations_v2.full_name", place),
        "locations_v1",
        "locations_v2",
    )


def records_by_author(
    spark: SparkSession, tables: Tables, author: str = "Odrin Fallowmere"
) -> DataFrame:
    """Return records whose byline equals ``author``, with their page metadata."""
    return _find_records(spark, tables, F.col("extras.author") == author, "extras")


def records_by_name(
    spark: SparkSession, tables: Tables, name: str = "Velmark Harbour Authority"
) -> DataFrame:
    """Return records that contain ``name`` as a proper name of any kind, sorted by descending polarity."""
    return _sort_by_polarity_desc(
        _find_records(
            spark,
            tables,
            null_safe_contains("all_names.proper_name", name),
            "all_names",
            "tone.polarity",
        )
    )


def records_by_quotation(
    spark: SparkSession,
    tables: Tables,
    quotation: str = "we'll mend the Selvane sea wall before the spring tide",
) -> DataFrame:
    """Return records that contain the exact ``quotation``, sorted by descending polarity."""
    has_quotation = null_safe_contains("quotations.quote_text", quotation)
    return _sort_by_polarity_desc(
        _find_records(spark, tables, has_quotation, "quotations", "tone.polarity")
    )


def records_by_places_and_name(
    spark: SparkSession,
    tables: Tables,
    places: Mapping[str, Sequence[str]] = _EXAMPLE_PLACES,
    name: str = "Ilvane Torquessa",
) -> DataFrame:
    """For each named search in ``places``, return records that mention ``name`` and all of that search's places."""
    search_matches = (
        F.when(
            reduce(
                and_,
                (
                    null_safe_contains("locations_v2.full_name", place)
                    for place in required_places
                ),
                F.lit(True),
            ),
            search_name,
        )
        for search_name, required_places in places.items()
    )
    name_matches_df = read_articles(spark, tables).filter(
        null_safe_contains("all_names.proper_name", name)
    )
    return _sort_by_polarity_desc(
        name_matches_df.select(
            F.explode(F.array_compact(F.array(*search_matches))).alias("search_name"),
            "record_id",
            "doc_id",
            "tone.tone",
            "tone.polarity",
            F.col("all_names.proper_name").alias("proper_names"),
        )
    )


def records_by_media_link(
    spark: SparkSession, tables: Tables, links: Mapping[str, str] = _EXAMPLE_LINKS
) -> DataFrame:
    """Return records that use each URL in ``links``, which is keyed by the media kinds in :data:`MEDIA_LISTS`."""
    if not links or links.keys() - MEDIA_LISTS.keys():
        raise ValueError(
            f"give URLs for some of {', '.join(MEDIA_LISTS)}, not for {list(links)}"
        )
    urls_by_kind = {kind: F.expr(MEDIA_LISTS[kind]) for kind in links}
    media_matches = (
        F.when(
            null_safe_contains(urls, links[kind]),
            F.struct(F.lit(kind).alias("media_kind"), urls.alias("urls")),
        )
        for kind, urls in urls_by_kind.items()
    )
    # An equality predicate can be pushed down to skip Parquet row groups; an array predicate cannot.
    predicates = (
        (
            F.col(kind) == links[kind]
            if kind == "share_image"
            else F.array_contains(urls, links[kind])
        )
        for kind, urls in urls_by_kind.items()
    )
    filtered_df = read_articles(spark, tables).filter(reduce(or_, predicates))
    matches_df = filtered_df.select(
        "record_id",
        "doc_id",
        "tone.polarity",
        F.inline(F.array_compact(F.array(*media_matches))),
    )
    return _sort_by_polarity_desc(
        matches_df.select("media_kind", "record_id", "doc_id", "urls", "polarity")
    )


def amounts_by_object(
    spark: SparkSession, tables: Tables, object_text: str = "sacks of grain"
) -> DataFrame:
    """Explode all amounts of the records that have an amount for ``object_text``, sorted by descending polarity."""
    amounts_df = _find_records(
        spark,
        tables,
        null_safe_contains("amounts.object_text", object_text),
        "tone.polarity",
        F.posexplode("amounts"),
    )
    return _sort_by_polarity_desc(
        amounts_df.selectExpr(
            "record_id",
            "doc_id",
            "pos + 1 AS amount_no",
            "col.object_text",
            "col.amount",
            "polarity",
        )
    )


def records_with_dimension(
    spark: SparkSession, tables: Tables, dim_id: str = "c8.19"
) -> DataFrame:
    """Return distinct records that have a score for a content-analysis dimension, sorted by ascending tone."""
    matches_df = _find_records(
        spark,
        tables,
        null_safe_contains("scores.dim_id", dim_id),
        "persons_v2",
        "share_image",
        "tone.tone",
    )
    return _sort_matches(matches_df.distinct(), F.asc_nulls_first("tone"))


def records_with_column(
    spark: SparkSession, tables: Tables, column: str = "counts_v2"
) -> DataFrame:
    """Return the IDs and ``column`` of records where it is not null. It must be one of the 27 record columns."""
    if column not in RECORD_SCHEMA.names:
        raise ValueError(f"{column!r} is not a record column")
    output_columns = dict.fromkeys(["record_id", "doc_id", column])
    return (
        read_articles(spark, tables)
        .filter(F.col(column).isNotNull())
        .select(*output_columns)
    )


def translated_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return machine-translated records, with their source language and translation engine as stored."""
    return _find_records(
        spark,
        tables,
        F.col("translation_info.source_lang").isNotNull(),
        "translation_info.*",
    )


def records_by_sql(
    spark: SparkSession, tables: Tables, statement: str = _EXAMPLE_STATEMENT
) -> DataFrame:
    """Register the tables as views under their own names and run an ad hoc Spark SQL statement."""
    register_views(spark, tables)
    return spark.sql(statement)


def records_near_point(
    spark: SparkSession,
    tables: Tables,
    latitude: float = 12.25,
    longitude: float = 41.1,
    radius_km: float = 150,
) -> DataFrame:
    """Return records that mention a place within ``radius_km`` of a point, with the nearest such place."""

    def to_distance_struct(place: Column, position: Column) -> Column:
        distance = distance_km(place, latitude, longitude).alias("distance_km")
        is_candidate = in_latitude_band(
            place, latitude, radius_km
        ) & has_valid_coordinates(place)
        return F.when(
            is_candidate,
            F.struct(distance, position, place["full_name"].alias("nearest_place")),
        )

    nearby_places = F.filter(
        F.transform(named_points(), to_distance_struct),
        lambda place: place["distance_km"] <= radius_km,
    )
    # Pass the array through a generator (explode) so that Spark does not recompute it for the filter.
    return (
        read_articles(spark, tables, spread=True)
        .select("record_id", "doc_id", F.explode(F.array(nearby_places)).alias("near"))
        .filter(F.array_size("near") > 0)
        .select(
            "record_id",
            "doc_id",
            F.array_min("near").alias("nearest"),
            F.size("near").alias("near_mentions"),
        )
        .select(
            "record_id",
            "doc_id",
            "nearest.nearest_place",
            "nearest.distance_km",
            "near_mentions",
        )
    )
