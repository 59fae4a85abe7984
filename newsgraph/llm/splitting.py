"""Regex pre-tokenisation, which splits texts into the pieces that BPE merges are applied to."""

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and numbers added after Unicode 16. The regex module recognises them, but tiktoken does not.
_RECENT_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHARACTER_PATTERN = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CHARACTERS
    )
    + "]"
)
_NONCHARACTER = "\uffff"


class Splitter:
    """Regex pre-tokeniser that, like tiktoken, treats characters added after Unicode 16 as unassigned."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def _by_spans(self, text: str) -> list[str]:
        masked = _RECENT_CHARACTER_PATTERN.sub(_NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked, concurrent=False)
        ]

    def _pieces(self, text: str, needs_masking: bool) -> list[str]:
        # findall is much faster, but returns capture groups instead of full matches if the pattern has any.
        if needs_masking or self._pattern.groups:
            return self._by_spans(text)
        return self._pattern.findall(text, concurrent=False)

    def __call__(self, texts: pa.Array) -> list[pa.BinaryArray]:
        """Split each text into UTF-8 encoded pieces. Texts must not be null."""
        needs_masking = pc.match_substring_regex(
            texts, _RECENT_CHARACTER_PATTERN.pattern
        ).to_pylist()
        return [
            pa.array(pieces, pa.binary())
            for pieces in map(self._pieces, texts.to_pylist(), needs_masking)
        ]
