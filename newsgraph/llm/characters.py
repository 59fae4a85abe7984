"""Lookup tables for vectorised character classification and lowercasing."""

import unicodedata

import numpy as np

# Classes up to and including DIGIT are word characters. LOWER includes marks and letters from caseless scripts.
LOWER, UPPER, DIGIT, SPACE, LINE_BREAK, SENTENCE_END, PUNCTUATION, SYMBOL = (
    ALL_KINDS
) = range(8)

_TABLE_SIZE = 0x10000
_KIND_BY_CATEGORY = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION}


def _classify_character(character: str) -> int:
    if character.isspace():
        return LINE_BREAK if character == "\n" else SPACE
    if character in ".!?。！？":
        return SENTENCE_END
    return (
        UPPER
        if character.isupper()
        else _KIND_BY_CATEGORY.get(unicodedata.category(character)[0], SYMBOL)
    )


_KIND_TABLE = np.array(
    [_classify_character(chr(codepoint)) for codepoint in range(_TABLE_SIZE)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(codepoint).lower()[0]) for codepoint in range(_TABLE_SIZE)], np.uint16
)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_characters(codepoints: np.ndarray) -> np.ndarray:
    """Return each code point's class. Those outside the Basic Multilingual Plane, mostly emoji, are ``SYMBOL``."""
    return _KIND_TABLE.take(codepoints, mode="clip")


def to_lowercase(codepoints: np.ndarray) -> np.ndarray:
    """Convert the code points of word characters to lowercase."""
    return _LOWERCASE_TABLE.take(codepoints, mode="clip")
