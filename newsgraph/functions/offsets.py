"""Match mentions within a record by character offset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgraph.functions.values import bind_once


def _first_mention_per_offset(mentions: str, label_field: str) -> str:
    entry = f"struct(bigint(mention.char_offset) AS offset, position, mention.{label_field} AS label)"
    entries = f"transform(arrays_zip({mentions}.char_offset, {mentions}.{label_field}), (mention, position) -> {entry})"
    sorted_entries = f"sort_array(filter({entries}, mark -> mark.offset IS NOT NULL AND mark.label <> ''))"
    deduplicated = "filter(usable, (mark, rank) -> rank = 0 OR mark.offset <> usable[rank - 1].offset)"
    return bind_once("usable", sorted_entries, deduplicated)


def nearest_mentions(offsets: str, mentions: str, label_field: str) -> Column:
    """For each offset, return the last mention at or ``before`` it and the first ``after`` it, as (gap, label).

    Mentions need an offset and a non-empty ``label_field``. If several share an offset, the first in the array is
    used. Gap and label are null when there is no such mention, and the gap is null for a null offset.

    Binary search makes this O(n log n) per record, with no pairwise comparison and no shuffle.
    """
    steps = "transform(sequence(int(log2(greatest(size(marks), 1) + 0.5D)), 0), bit -> shiftleft(1, bit))"
    advance = "(found, step) -> if(get(marks, found + step - 1).offset <= at, found + step, found)"
    before = "struct(at - get(marks, found - 1).offset AS gap, get(marks, found - 1).label) AS before"
    after = (
        "struct(get(marks, found).offset - at AS gap, get(marks, found).label) AS after"
    )
    search = f"transform({offsets}, at -> aggregate(steps, 0, {advance}, found -> struct({before}, {after})))"
    return F.expr(
        bind_once(
            "marks",
            _first_mention_per_offset(mentions, label_field),
            bind_once("steps", steps, search),
        )
    )
