"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002) in pure Spark SQL.

A mask such as ``1111011`` hashes only the words at its 1 positions, so a substitution at a 0 position does not change
the hash. The masks are chosen so that at least one matches wherever the substitutions fall, which guarantees that no
overlap is missed. A seed shared by a document and a benchmark item gives a candidate alignment, which is verified by
comparing the words around the hit.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.corpus import ROW_KEY_COLUMNS, row_key, sanitize_text, with_row_key
from newsgraph.operators.materialise import SizedDataFrame, materialise_with_stats
from newsgraph.operators.skew import join_lookup

# The Bloom filter for a large benchmark has at most 2 ** _FILTER_ROW_BITS rows of 64 bits.
_FILTER_ROW_BITS = 21


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than ``window`` must match exactly and in full. Items shorter than ``min_words`` are ignored because
    they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        edit_sets = combinations(range(self.window), self.substitutions)
        if not self._hits(self.min_words, ()) or not all(
            self._hits(self.window, edits) for edits in edit_sets
        ):
            raise ValueError(f"the masks {self.masks} would miss some overlaps")

    def _hits(self, length: int, edit_positions: tuple[int, ...]) -> bool:
        shifted = (
            ("0" * i + mask).ljust(length, "0")
            for mask in self.masks
            for i in range(length - len(mask) + 1)
        )
        return any(
            all(mask[position] == "0" for position in edit_positions)
            for mask in shifted
        )


def _words() -> Column:
    """Split ``text`` into lowercase alphanumeric words, so that matching ignores case and punctuation."""
    return F.array_remove(
        F.split(F.lower(sanitize_text()), r"[^a-z\p{L}\p{M}\p{N}]+"), ""
    )


def _generate_seeds(
    df: DataFrame, keys: list[str], masks: tuple[str, ...]
) -> DataFrame:
    """Generate one ``seed`` hash per mask and position (``place``) in each ``words`` array."""
    hashed = df.select(
        *keys, F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
    )
    exploded = hashed.select("*", F.posexplode_outer("hashes").alias("place", "hash"))

    def seed(mask: str) -> Column:
        hashes = (
            F.get("hashes", F.col("place") + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            F.col("place") + len(mask) <= F.size("hashes"),
            F.xxhash64(F.lit(masks.index(mask)), *hashes),
        )

    return exploded.select(
        *keys, "place", F.explode(F.array(*map(seed, masks))).alias("seed")
    ).filter("seed IS NOT NULL")


def _join_seeds(doc_seeds: DataFrame, item_seeds: SizedDataFrame) -> DataFrame:
    """Join document seeds to benchmark item seeds.

    If the item seeds are too large to broadcast, prefilter the document seeds with a Bloom filter to cut the shuffle.
    """
    if not item_seeds.fits_broadcast:
        row_index = F.shiftrightunsigned("seed", 64 - _FILTER_ROW_BITS)
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter = item_seeds.rows.groupBy(row_index.alias("filter_row")).agg(
            F.bit_or(bitmask).alias("set_bits")
        )
        might_contain = (row_index == F.col("filter_row")) & (
            bitmask.bitwiseAND(F.col("set_bits")) == bitmask
        )
        doc_seeds = doc_seeds.join(F.broadcast(bloom_filter), might_contain, "semi")
    return join_lookup(doc_seeds, item_seeds, ["seed"])


def _extract_candidate_passages(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Extract the document ``passage`` around each alignment's hits. ``low`` is its starting word index in the item."""

    def extract_passage(hit: Column) -> Column:
        item_start = F.greatest(hit["first_hit"] - rule.window, -hit["shift"], F.lit(0))
        doc_end = F.least(hit["last_hit"] + hit["shift"] + rule.window, F.size("words"))
        passage = F.transform(
            F.sequence(item_start + hit["shift"], doc_end - 1),
            lambda i: F.get("words", i),
        )
        return F.struct(hit["item"], hit["shift"], item_start, passage)

    return candidates.select(
        *ROW_KEY_COLUMNS,
        F.inline(F.transform("hits", extract_passage)).alias(
            "item", "shift", "low", "passage"
        ),
    )


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare candidate passages with their benchmark items word by word.

    A span starts at the beginning of the passage or after a mismatch, and ends before exceeding the substitution limit.
    """
    mismatches = "filter(sequence(0, length - 1), at -> get(passage, at) != get(item_words, low + at))"
    spans = "transform(concat(array(-1), changed), (at, n) -> array(at + 1, nvl(get(changed, n + allowed), length)))"
    # Use a generator because a filter would be pushed down into the join, comparing the words a second time.
    match_bounds = "inline(transform(slice(matches, 1, 1), span -> struct(span[0], element_at(matches, -1)[1])))"
    return (
        alignments.withColumn(
            "length", F.expr("least(size(passage), size(item_words) - low)")
        )
        .withColumn(
            "allowed",
            F.expr(f"if(size(item_words) < {rule.window}, 0, {rule.substitutions})"),
        )
        .withColumn("changed", F.expr(mismatches))
        .withColumn("width", F.expr(f"least(size(item_words), {rule.window})"))
        .withColumn(
            "matches", F.expr(f"filter({spans}, span -> span[1] - span[0] >= width)")
        )
        .select("*", F.expr(match_bounds).alias("start", "stop"))
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "item_id",
            "low + start + shift AS doc_word",
            "low + start AS item_word",
            "stop - start AS n_words",
            "size(filter(changed, at -> at >= start AND at < stop)) AS n_substituted",
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", _words().alias("words")
    )
    items = materialise_with_stats(
        items.filter(F.size("words") >= rule.min_words).dropDuplicates(["item"])
    )
    item_seeds = _generate_seeds(items.rows, ["item"], rule.masks).withColumnRenamed(
        "place", "item_place"
    )

    doc_seeds = _generate_seeds(
        docs.select(*row_key(), _words().alias("words")), ROW_KEY_COLUMNS, rule.masks
    )
    hits = (
        _join_seeds(doc_seeds, materialise_with_stats(item_seeds))
        .groupBy(
            *ROW_KEY_COLUMNS,
            "item",
            (F.col("place") - F.col("item_place")).alias("shift"),
        )
        .agg(
            F.min("item_place").alias("first_hit"),
            F.max("item_place").alias("last_hit"),
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("item", "shift", "first_hit", "last_hit")).alias(
                "hits"
            )
        )
    )
    candidates = join_lookup(
        docs.select(*row_key(), "text"), hits, ROW_KEY_COLUMNS
    ).withColumn("words", _words())
    alignments = _extract_candidate_passages(candidates, rule)
    return _verify_alignments(
        join_lookup(alignments, items.named("item", "item_id", "item_words"), ["item"]),
        rule,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and an ``overlaps`` array for each row of ``docs`` (``doc_id``, ``text``).

    Each alignment with an item of ``benchmark`` (``item_id``, ``text``) gives one overlap, spanning its first to last
    matching window. An overlap holds the ``item_id``, the zero-based starting word index in the document and in the
    item, the word count and the number of substitutions.

    Null text never matches, null IDs are passed through, and benchmark items are deduplicated. Duplicate documents
    each get an output row, and long text is never truncated. An empty benchmark flags no documents. Other columns are
    ignored.
    """
    overlaps = _find_overlaps(docs, benchmark, rule)
    overlap = F.struct(
        *(name for name in overlaps.columns if name not in ROW_KEY_COLUMNS)
    )
    overlaps_by_doc = overlaps.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(overlap)).alias("overlaps")
    )
    return join_lookup(
        docs.select("doc_id", *row_key()), overlaps_by_doc, ROW_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "`overlaps` IS NOT NULL AS contaminated",
        "nvl(`overlaps`, array()) AS `overlaps`",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags and return the rest unchanged."""
    contaminated_keys = (
        _find_overlaps(docs, benchmark, rule).select(*ROW_KEY_COLUMNS).distinct()
    )
    return join_lookup(
        with_row_key(docs), contaminated_keys, ROW_KEY_COLUMNS, "anti"
    ).select("row.*")
