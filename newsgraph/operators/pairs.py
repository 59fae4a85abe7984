"""Co-occurrence counts for pairs of items that appear in the same record.

Pairs are generated within a record's lists, never across records that share a key. Records with identical lists are
grouped before pair generation, and long lists are split into tiles so that tasks can expand them in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.operators.lists import explode_by_kind
from newsgraph.operators.materialise import materialise
from newsgraph.operators.skew import join_lookup

TILE_LENGTH = 16

# Records with more items than this justify an extra pruning pass before pair generation.
LONG_LIST_THRESHOLD = 256


def generate_tiles(left: str, right: str | None = None) -> Column:
    """Build a generator column of tiles (``lefts``, ``rights``) that cover each pair from two lists exactly once.

    If ``right`` is omitted, pairs are drawn from within ``left``, which must be sorted and deduplicated.
    """
    right_sql = right or f"slice({left}, start + 1, size({left}))"
    tile_sql = (
        f"struct(slice({left}, start, {TILE_LENGTH}) AS lefts, {right_sql} AS rights)"
    )
    return F.expr(
        f"inline(transform(sequence(1, greatest(size({left}), 1), {TILE_LENGTH}), start -> {tile_sql}))"
    )


def expand_tiles(tiles: DataFrame, within_one_list: bool) -> DataFrame:
    """Explode ``lefts`` and ``rights`` into one row per pair (``first``, ``second``)."""
    pairs = tiles.withColumn("first", F.explode("lefts")).withColumn(
        "second", F.explode("rights")
    )
    return (pairs.filter("first < second") if within_one_list else pairs).drop(
        "lefts", "rights"
    )


def _aggregate_by_document(lists_df: DataFrame, is_long: Column) -> DataFrame:
    min_lists = F.min("lists")
    max_lists = F.max("lists")
    aggregates = (
        min_lists.alias("lists"),
        (min_lists != max_lists).alias("varies"),
        F.max(is_long).alias("has_long"),
    )
    return materialise(lists_df.groupBy("doc_id").agg(*aggregates))


def _prune_long_lists(lists_df: DataFrame, is_long: Column) -> DataFrame:
    """Prune long lists of items that appear in only one document, since their pairs cannot recur."""
    sides = lists_df.schema["lists"].dataType.names
    hashed_df = lists_df.withColumn(
        "long_list", F.when(is_long, F.sha2(F.to_json("lists"), 256))
    )
    items = explode_by_kind(
        hashed_df, {side: f"lists.{side}" for side in sides}, "item"
    ).drop("lists")
    recurring_items = (
        items.groupBy("kind", "item")
        .agg((F.min("doc_id") != F.max("doc_id")).alias("recurs"))
        .filter("recurs")
    )
    retained_items = join_lookup(
        items.filter(F.col("long_list").isNotNull()).distinct(),
        recurring_items,
        ["kind", "item"],
        "semi",
    )
    list_aggs = (
        F.sort_array(
            F.collect_list(F.when(F.col("kind") == side, F.col("item")))
        ).alias(side)
        for side in sides
    )
    pruned_df = retained_items.groupBy("doc_id", "long_list").agg(
        F.struct(*list_aggs).alias("lists")
    )
    return (
        hashed_df.filter(F.col("long_list").isNull())
        .unionByName(pruned_df)
        .drop("long_list")
    )


def find_recurring_pairs(
    df: DataFrame, left: Column, right: Column | None = None
) -> DataFrame:
    """Return pairs (``first``, ``second``) whose distinct ``doc_id`` count, ``documents``, is at least two.

    Most documents have identical lists in all their rows, so they contribute one to each pair's count. Only the
    remaining documents need ``doc_id`` included in a shuffle to deduplicate their pairs.
    """
    sides = {"left": left} if right is None else {"left": left, "right": right}
    sorted_lists = F.struct(
        *(F.sort_array(side).alias(name) for name, side in sides.items())
    )
    lists_df = df.select("doc_id", sorted_lists.alias("lists"))
    tile_expr = generate_tiles(*(f"lists.{name}" for name in sides))
    is_long = sum(F.array_size(f"lists.{name}") for name in sides) > LONG_LIST_THRESHOLD

    documents = _aggregate_by_document(lists_df, is_long)
    if not documents.filter("has_long").isEmpty():
        lists_df = materialise(_prune_long_lists(lists_df, is_long))
        documents = _aggregate_by_document(lists_df, is_long)

    uniform_tiles = (
        documents.filter("NOT varies")
        .select(tile_expr)
        .groupBy("lefts", "rights")
        .agg(F.count("*").alias("documents"))
    )
    varying_tiles = join_lookup(
        lists_df, documents.filter("varies").select("doc_id"), ["doc_id"], "semi"
    ).select("doc_id", tile_expr)
    varying_pairs = expand_tiles(varying_tiles.distinct(), right is None).distinct()
    return (
        expand_tiles(uniform_tiles, right is None)
        .unionByName(
            varying_pairs.select("first", "second", F.lit(1).alias("documents"))
        )
        .groupBy("first", "second")
        .agg(F.sum("documents").alias("documents"))
        .filter("documents > 1")
    )
