"""Column helpers for separating valid values from the placeholders in the feed's arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor ``''``."""
    return as_column(text) != ""


def empty_as_null(text: Column | str) -> Column:
    """Replace ``''`` with null so that aggregates skip it."""
    return F.nullif(as_column(text), F.lit(""))


def is_finite(column: Column | str) -> Column:
    """Check that a number is not null, infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < math.inf


def has_publication_time() -> Column:
    """Check that a record has a publication timestamp."""
    return F.col("published_at").isNotNull()


def finite_tone() -> Column:
    """Return a record's overall tone if it is finite, otherwise null."""
    return F.when(is_finite("tone.tone"), F.col("tone.tone"))


def tone_totals(tone: Column) -> list[Column]:
    """Return the partial aggregates (sum and count) used by :func:`mean_tone`."""
    return [F.sum(tone).alias("tone_sum"), F.count(tone).alias("tone_count")]


def mean_tone() -> Column:
    """Aggregate :func:`tone_totals` into the overall mean tone, or null if there are no tones."""
    return F.try_divide(F.sum("tone_sum"), F.sum("tone_count")).alias("avg_tone")


def distinct_values(values: Column | str) -> Column:
    """Deduplicate a string array and drop null and empty elements."""
    return F.array_except(values, F.expr("array('', NULL)"))


def null_safe_contains(values: Column | str, target: str) -> Column:
    """Check whether an array contains exactly ``target``. Null arrays and elements give false instead of null."""
    return F.coalesce(F.array_contains(values, target), F.lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, so that Spark does not recompute it in every branch."""
    return f"transform(array({value}), {name} -> {body})[0]"
