"""Column functions for the entity mention arrays of a record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgraph.functions.values import distinct_values

# Maps each entity type to its mention array column and the struct field that holds the term.
MENTION_LISTS = {
    "person": ("persons_v2", "person"),
    "org": ("orgs_v2", "org"),
    "theme": ("themes_v2", "theme"),
    "place": ("locations_v2", "full_name"),
    "name": ("all_names", "proper_name"),
}


def mention_terms(entity_type: str) -> Column:
    """Return the distinct non-empty terms that a record mentions for an entity type."""
    return distinct_values(".".join(MENTION_LISTS[entity_type]))


def extract_mentions(entity_type: str) -> Column:
    """Return all mentions of an entity type, including placeholders, as an array of (term, char_offset)."""
    column, field = MENTION_LISTS[entity_type]
    return F.arrays_zip(
        F.col(f"{column}.{field}").alias("term"),
        F.col(f"{column}.char_offset").alias("char_offset"),
    )


def countries() -> Column:
    """Return the distinct country codes of the locations that a record mentions."""
    return distinct_values("locations_v2.country_code")
