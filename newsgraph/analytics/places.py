"""Geographic analytics: coverage volume and tone by location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgraph.functions.geo import has_valid_coordinates, named_points
from newsgraph.functions.mentions import countries
from newsgraph.functions.offsets import nearest_mentions
from newsgraph.functions.sketches import lane, merged_quantiles, quantile_sketch
from newsgraph.functions.times import utc_day_number, utc_week_start
from newsgraph.functions.values import (
    empty_as_null,
    finite_tone,
    has_publication_time,
    is_finite,
    mean_tone,
    non_empty,
    tone_totals,
)
from newsgraph.operators.lists import explode_with_first_flag
from newsgraph.operators.pairs import expand_tiles, generate_tiles
from newsgraph.operators.ranks import top_value_by_weight
from newsgraph.parsing.fields import TRANSLATION_LABELS
from newsgraph.sources.tables import Tables, read_articles

QUANTILE_RANK_ERROR = 0.01


def _read_country_tones(
    spark: SparkSession, tables: Tables, *columns: Column
) -> DataFrame:
    """Return one row per record and mentioned country, for records with a finite tone."""
    articles_df = (
        read_articles(spark, tables)
        .filter(is_finite("tone.tone"))
        .select("locations_v2", "tone.tone", *columns)
    )
    return articles_df.withColumn("country_code", F.explode(countries())).drop(
        "locations_v2"
    )


def country_tone_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily average tone per country, with a 7-day moving average and the previous day's tone."""
    country_window = Window.partitionBy("country_code").orderBy("day")
    rolling_7d_window = country_window.rangeBetween(-6, 0)
    avg_tone = F.col("tone_sum") / F.col("records")
    return (
        _read_country_tones(spark, tables, utc_day_number("published_at").alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("country_code", "day")
        .agg(F.count("*").alias("records"), F.sum("tone").alias("tone_sum"))
        .select(
            "country_code",
            F.date_from_unix_date("day").alias("day_utc"),
            "records",
            avg_tone.alias("avg_tone"),
            F.sum("records").over(rolling_7d_window).alias("records_7d"),
            (
                F.sum("tone_sum").over(rolling_7d_window)
                / F.sum("records").over(rolling_7d_window)
            ).alias("avg_tone_7d"),
            F.max(avg_tone)
            .over(country_window.rangeBetween(-1, -1))
            .alias("previous_day_tone"),
        )
    )


def language_tone_gap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each country's record count and average tone per source language with its English coverage."""
    language = F.regexp_replace(
        "translation_info.source_lang", f"^{TRANSLATION_LABELS['source_lang']}", ""
    )

    def get_english_baseline(column: str) -> Column:
        return F.max(F.when(F.col("language_code").isNull(), F.col(column))).over(
            Window.partitionBy("country_code")
        )

    return (
        _read_country_tones(spark, tables, language.alias("language_code"))
        .groupBy("country_code", "language_code")
        .agg(F.count("*").alias("records"), F.avg("tone").alias("avg_tone"))
        .withColumns(
            {
                "english_records": F.zeroifnull(get_english_baseline("records")),
                "english_tone": get_english_baseline("avg_tone"),
            }
        )
        .filter(non_empty("language_code"))
    )


def approx_tone_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of tone per country using mergeable sketches."""
    quantiles = F.expr(merged_quantiles("sketch", (0.05, 0.5, 0.95)))
    return (
        _read_country_tones(spark, tables)
        .select("*", lane(spark))
        .groupBy("country_code", "lane")
        .agg(
            F.count("*").alias("records"),
            F.expr(quantile_sketch("tone", QUANTILE_RANK_ERROR)).alias("sketch"),
        )
        .groupBy("country_code")
        .agg(F.sum("records").alias("records"), quantiles.alias("quantiles"))
        .selectExpr(
            "country_code",
            "records",
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )


def country_pair_tone(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute weekly co-occurrence counts and average tone per country pair, with the previous week's count."""
    tiles_df = (
        read_articles(spark, tables)
        .filter(
            has_publication_time() & (F.array_size("locations_v2.country_code") > 1)
        )
        .select(
            utc_week_start("published_at").alias("week_start"),
            F.sort_array(countries()).alias("countries"),
            finite_tone().alias("tone"),
        )
        .select("week_start", "tone", generate_tiles("countries"))
        .groupBy("week_start", "lefts", "rights")
        .agg(F.count("*").alias("records"), *tone_totals(F.col("tone")))
    )
    previous_week_window = (
        Window.partitionBy("country_a", "country_b")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        expand_tiles(tiles_df, within_one_list=True)
        .groupBy(
            "week_start",
            F.col("first").alias("country_a"),
            F.col("second").alias("country_b"),
        )
        .agg(F.sum("records").alias("records"), mean_tone())
        .withColumn(
            "previous_records",
            F.zeroifnull(F.sum("records").over(previous_week_window)),
        )
    )


def geo_grid(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate location mentions by one-degree grid cell, with record count, average tone and top location."""

    def assign_grid_cell(location: Column) -> Column:
        lat_cell, lon_cell = (
            F.floor(location[axis].cast("double")).cast("int")
            for axis in ("latitude", "longitude")
        )
        cell = F.struct(lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"))
        return F.when(
            has_valid_coordinates(location),
            F.struct(cell.alias("cell"), location["full_name"].alias("name")),
        )

    points = F.transform(named_points(), assign_grid_cell).alias("points")
    article_points_df = read_articles(spark, tables, spread=True).select(
        points, finite_tone().alias("tone")
    )
    return (
        explode_with_first_flag(article_points_df, "points", "point", by="cell")
        .groupBy(
            "point.cell.lat_cell",
            "point.cell.lon_cell",
            empty_as_null("point.name").alias("place"),
        )
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("is_first").alias("records"),
            *tone_totals(F.when(F.col("is_first"), F.col("tone"))),
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("records").alias("records"),
            mean_tone(),
            top_value_by_weight("place", "mentions").alias("top_place"),
        )
    )


def theme_location_proximity(
    spark: SparkSession, tables: Tables, max_distance: int = 500
) -> DataFrame:
    """Match each theme mention to the nearest location by character offset, and count by theme and country."""
    nearest_locations = nearest_mentions(
        "themes_v2.char_offset", "locations_v2", "country_code"
    )
    is_preceding_nearest = (
        "place.after.gap IS NULL OR place.before.gap <= place.after.gap"
    )
    return (
        read_articles(spark, tables, spread=True)
        .filter(F.array_size("locations_v2.char_offset") > 0)
        .select(
            F.inline(F.arrays_zip("themes_v2.theme", nearest_locations.alias("place")))
        )
        .selectExpr(
            "theme", f"if({is_preceding_nearest}, place.before, place.after) AS nearest"
        )
        .filter(non_empty("theme") & (F.col("nearest.gap") <= max_distance))
        .groupBy("theme", F.col("nearest.label").alias("country_code"))
        .agg(F.count("*").alias("mentions"), F.avg("nearest.gap").alias("avg_distance"))
    )
