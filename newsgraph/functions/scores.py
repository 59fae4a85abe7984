"""Column functions for a record's content-analysis scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgraph.functions.values import bind_once

# ID prefix of the word-count dimensions. The other dimensions hold averages or the text length.
WORD_COUNT_PREFIX = "c"


def score_per_dimension() -> Column:
    """Return a record's finite scores as an array of (dim_id, score), summing duplicate dimensions."""
    valid_scores = "filter(scores, entry -> entry.dim_id <> '' AND abs(entry.score) < double('inf'))"
    run_starts = "filter(sequence(0, size(sorted)), at -> NOT (get(sorted, at).dim_id <=> get(sorted, at - 1).dim_id))"
    run_sum = "aggregate(slice(sorted, at + 1, starts[run + 1] - at), 0D, (total, entry) -> total + entry.score)"
    sums = f"transform(slice(starts, 1, size(starts) - 1), (at, run) -> struct(sorted[at].dim_id, {run_sum} AS score))"
    summed_scores = bind_once(
        "sorted", "sort_array(usable)", bind_once("starts", run_starts, sums)
    )
    has_duplicates = "size(array_distinct(usable.dim_id)) < size(usable)"
    return F.expr(
        bind_once(
            "usable", valid_scores, f"if({has_duplicates}, {summed_scores}, usable)"
        )
    )
