"""Split texts into pre-tokens at exactly the same boundaries as tiktoken.

The ``regex`` module and tiktoken may use different Unicode versions, so a recently assigned
character can be a letter or digit in only one of them. Before matching, each such character is
replaced with a placeholder that both libraries classify the way tiktoken classifies the original.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import regex
import tiktoken

# Stable across Unicode versions: a caseless letter, a digit, and a code point that is neither.
_CLASS_PLACEHOLDERS = {
    r"\p{L}": "\N{HEBREW LETTER ALEF}",
    r"\p{N}": "\N{ARABIC-INDIC DIGIT ZERO}",
}
_UNASSIGNED = chr(0xFFFF)


class Splitter:
    """A pre-tokeniser that finds the matches of a split pattern."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._disputed = frozenset(_disputed())
        self._stand_ins = str.maketrans(_disputed())

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        if (normalised := self._with_stand_ins(text)) is text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(normalised)
        ]

    def next_cut(self, text: str) -> Callable[[int], int]:
        """Return a function that maps a pre-token's start offset in ``text`` to its end offset."""
        normalised = self._with_stand_ins(text)
        return lambda start: self._pattern.match(normalised, start).end()

    def _with_stand_ins(self, text: str) -> str:
        is_compatible = text.isascii() or self._disputed.isdisjoint(text)
        return text if is_compatible else text.translate(self._stand_ins)


def all_characters() -> str:
    """Return all Unicode code points in order, excluding surrogates."""
    return np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")


@cache
def _disputed() -> dict[str, str]:
    """Map each character that ``regex`` and tiktoken classify differently to its placeholder.

    tiktoken drops text its pattern does not match, so an encode/decode round trip yields the
    members of a character class.
    """
    characters = all_characters()
    ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for char_class, placeholder in _CLASS_PLACEHOLDERS.items():
        encoding = tiktoken.Encoding(
            char_class, pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(characters)))
        regex_chars = set(regex.findall(char_class, characters))
        regex_only |= dict.fromkeys(regex_chars - tiktoken_chars, _UNASSIGNED)
        tiktoken_only |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return regex_only | tiktoken_only
