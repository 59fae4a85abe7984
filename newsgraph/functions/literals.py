"""Parse numbers and timestamps from untrusted strings.

These functions take and return Spark SQL expression strings. The record parser combines about a hundred of them, and
passing Spark one string per column is much faster than building the same expression tree through the Column API.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    TimestampType,
)

# Validate first: Spark's casts also accept Java literals (1d, 0x1p3), non-ASCII digits and control characters.
_DECIMAL_PATTERN = "(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)"
_EXPONENT_PATTERN = "[eE][+-]?[0-9]++"


def _matches_number_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE '^ *[+-]?(?:{pattern}) *\\z'"


def parse_timestamp(text: str) -> str:
    """Parse exactly 14 digits (yyyyMMddHHmmss) as a UTC timestamp, returning null if invalid."""
    return (
        rf"CASE WHEN {text} RLIKE '^(?!0000)[0-9]{{14}}\\z' "
        f"THEN try_to_timestamp(concat({text}, 'Z'), 'yyyyMMddHHmmssX') END"
    )


def _parse_double(text: str) -> str:
    is_valid = _matches_number_pattern(
        text, f"{_DECIMAL_PATTERN}(?:{_EXPONENT_PATTERN})?|(?i:nan|inf|infinity)"
    )
    # A signed NaN is the only input that matches the pattern but fails the cast.
    return f"CASE WHEN {is_valid} THEN coalesce(try_cast({text} AS double), double('NaN')) END"


def _parse_coordinate(text: str, kind: str) -> str:
    # Cast scientific notation to double first: rescaling a decimal such as 1e-99999999 would stall the task.
    return (
        f"CASE WHEN {text} = '' THEN CAST(0 AS {kind}) "
        f"WHEN {_matches_number_pattern(text, _DECIMAL_PATTERN)} THEN try_cast({text} AS {kind}) "
        f"WHEN {_matches_number_pattern(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN)} THEN try_cast(try_cast({text} AS double) AS {kind}) END"
    )


def read_value(text: str, kind: DataType) -> str:
    """Parse ``text`` as type ``kind``, returning null if malformed or out of range, and 0 for an empty coordinate."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, TimestampType):
        return parse_timestamp(text)
    if isinstance(kind, DoubleType):
        return _parse_double(text)
    if isinstance(kind, DecimalType):
        return _parse_coordinate(text, kind.simpleString())
    return f"CASE WHEN {_matches_number_pattern(text, '[0-9]++')} THEN try_cast({text} AS {kind.simpleString()}) END"


def default_value(kind: DataType) -> str:
    """Return the default for a missing value: ``''``, 0 or false."""
    return "''" if isinstance(kind, StringType) else f"CAST(0 AS {kind.simpleString()})"
