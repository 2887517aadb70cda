"""A weighted lexicon, matched with Aho-Corasick against text normalized to undo obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick

# Cyrillic and Greek homoglyphs, mapped to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip("аАвВсСԁеЕһНіІјЈкКмМоОрРԛѕЅтТԝхХуУ", "aabbccdeehhiijjkkmmooppqssttwxxyy")
    ),
    **dict(zip("αΑβΒεΕΗιΙκΚΜηΝοΟρΡτΤυνωχΧγΥΖ", "aabbeehiikkmnnooppttuvwxxyyz")),
}

# Leetspeak substitutions. "1" can mean "i" or "l", so "l" is also normalized to "i".
_LEET_DIGITS = dict(zip("0134578l", "oieastbi"))
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_ASCII_FOLD_TABLE = bytes(
    ord(_LEET_DIGITS.get(char.lower(), char.lower()) if char.isalnum() else " ")
    for char in map(chr, range(128))
) + bytes(range(128, 256))

# Characters the ASCII table cannot normalize: leetspeak symbols before a letter or digit, and
# non-ASCII characters other than lowercase Latin-1 letters.
_SPECIAL_CHAR_PATTERN = re.compile(
    r"[@$!](?=[0-9A-Za-z])|[^\x00-\x7f\xdf-\xf6\xf8-\xff]"
)

# Smoothing term added to the word count, so one match cannot inflate a very short text's density.
_PRIOR_WORDS = 50


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping look-alikes and dropping invisible characters."""
    normalized = _SPECIAL_CHAR_PATTERN.sub(
        _normalize_char, unicodedata.normalize("NFKC", text)
    )
    return normalized.encode().translate(_ASCII_FOLD_TABLE).decode().split()


def _normalize_char(match: re.Match) -> str:
    char = match[0]
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    letter = _LEET_SYMBOLS.get(char) or _HOMOGLYPHS.get(char)
    return letter or (char.lower() if category[0] in "LMN" else " ")


def term_to_pattern(term: str) -> str:
    """Normalize a term and pad it with spaces; a trailing ``*`` makes it a prefix pattern."""
    return f" {' '.join(normalize_words(term))}{'' if term.endswith('*') else ' '}"


@dataclass(frozen=True)
class Lexicon:
    """Weighted patterns. A match contained in a longer match is ignored.

    A zero-weight pattern therefore acts as an exception: "trash can" suppresses the "trash" in it.
    """

    weights: Mapping[str, float]

    @classmethod
    def of(cls, terms: Mapping[str, float], exceptions: Iterable[str] = ()) -> Lexicon:
        """Build a lexicon from raw words or phrases; ``stem*`` matches words with that prefix."""
        weights = {**terms, **dict.fromkeys(exceptions, 0.0)}
        return cls(
            {
                term_to_pattern(term): weights[term]
                for term in weights
                if normalize_words(term)
            }
        )

    def density(self, text: str) -> float:
        """Return the total match weight divided by the smoothed word count."""
        words = normalize_words(text)
        return sum(weight for _, weight in self._matches(words)) / (
            len(words) + _PRIOR_WORDS
        )

    def contexts(self, text: str, lengths: Iterable[int]) -> set[str]:
        """Return n-gram patterns of the given lengths containing a weighted match's first word."""
        words = normalize_words(text)
        match_offsets = {offset for offset, weight in self._matches(words) if weight}
        if not match_offsets:
            return set()
        word_offsets = accumulate((len(word) + 1 for word in words), initial=0)
        match_indices = [
            idx for idx, offset in enumerate(word_offsets) if offset in match_offsets
        ]
        return {
            f" {' '.join(words[start : start + length])} "
            for length in lengths
            for idx in match_indices
            for start in range(
                max(idx - length + 1, 0), min(idx, len(words) - length) + 1
            )
        }

    def _matches(self, words: list[str]) -> Iterator[tuple[int, float]]:
        """Yield the start offset and weight of each match not contained in a longer one."""
        if not self.weights:
            return
        matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = sorted(
            (end + 1 - length, -length, weight) for end, (length, weight) in matches
        )
        max_end = 0
        for start, neg_length, weight in spans:
            if start - neg_length > max_end:
                max_end = start - neg_length
                yield start, weight

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton
