"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalized so that homoglyphs and leetspeak map to the same form, then a single
Aho-Corasick pass finds all terms and exception phrases, regardless of lexicon size. Terms inside an
exception phrase are ignored. The weights of the remaining matches are summed and normalized by text length.
Term frequency and length both scale sublinearly: one repeated word does not outweigh several
different insults, and a long text dilutes a single insult but cannot mask a series of them.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.texts import TextKernel, apply_to_texts

# Cyrillic, Greek and digit homoglyphs of each Latin letter. 1 can mean either i or l, so l is folded to i.
HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вьβ8",
    "c": "сϲς",
    "d": "ԁ",
    "e": "еєε3",
    "g": "ɡ69",
    "h": "нһ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оο0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ2",
}
# Symbols treated as letters when followed by a letter, and as punctuation otherwise.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i"}
# Harmless uses of words that are often insults.
COMMON_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Smoothing constant added to every word count, so that very short texts do not get extreme scores.
_PRIOR_WORDS = 20
_REPEAT_POWER, _LENGTH_POWER = 0.5, 0.25

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_ESCAPED_SYMBOLS = re.escape("".join(SYMBOL_TO_LETTER))
_ACCENTS = re.compile(r"[\u0300-\u036f]")
_PUNCTUATION = re.compile(
    rf"[{_ESCAPED_SYMBOLS}](?<![{_ESCAPED_SYMBOLS}].)[{_ESCAPED_SYMBOLS}]*+(?!\w)|[!|](?<!\S.)"
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, a bias (the log-odds of a text with no matches), and exception phrases that suppress matches.

    Each term or phrase is one or more whole words. A trailing `*` makes the last word a prefix match.
    """

    weights: Mapping[str, float]
    bias: float
    exceptions: tuple[str, ...] = COMMON_EXCEPTIONS


def toxicity_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the probability that a text is toxic, without truncating it. Null or empty texts score as no matches."""

    def create_kernel() -> TextKernel:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

        def compute_log_odds(text: str) -> float:
            term_frequencies = matcher.evidence(fold(text))
            return lexicon.bias + sum(
                lexicon.weights[term] * frequency
                for term, frequency in term_frequencies.items()
            )

        return lambda texts: pa.array(
            map(compute_log_odds, texts.to_pylist()), pa.float64()
        )

    return 1 / (1 + F.exp(-apply_to_texts(text, create_kernel, "double")))


def drop_toxic_documents(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Rows are scored independently, without a shuffle."""
    return docs.filter(toxicity_score("text", lexicon) < threshold)


class _CharFoldCache(dict):
    """Lazily populated translation table from code points to their folded forms."""

    def __missing__(self, code_point: int) -> str:
        folded = ""
        for char in unicodedata.normalize("NFKC", chr(code_point)):
            if char.isalnum() or char in SYMBOL_TO_LETTER:
                folded += _HOMOGLYPH_TO_LATIN.get(char) or _HOMOGLYPH_TO_LATIN.get(
                    char.lower(), char.lower()
                )
            elif unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf"):
                folded += " "
        self[code_point] = folded
        return folded


_CHAR_FOLD_CACHE = _CharFoldCache()


def fold(text: str) -> str:
    """Normalize text to lowercase, single-spaced words, removing invisible characters and replacing homoglyphs."""
    text = unicodedata.normalize("NFC", text).translate(_CHAR_FOLD_CACHE)
    if any(symbol in text for symbol in SYMBOL_TO_LETTER):
        text = _PUNCTUATION.sub(" ", text).translate(str.maketrans(SYMBOL_TO_LETTER))
    return " ".join(text.split())


def _strip_accents(text: str) -> str:
    return _ACCENTS.sub("", unicodedata.normalize("NFD", text))


def scaled_term_frequency(
    n_matches: float | np.ndarray, n_words: float | np.ndarray
) -> float | np.ndarray:
    """Return the sublinear, length-normalized term frequency used to scale a term's weight."""
    return n_matches**_REPEAT_POWER / (n_words + _PRIOR_WORDS) ** _LENGTH_POWER


class TermMatcher:
    """Aho-Corasick matcher for terms and exception phrases. If terms fold to the same pattern, the last is used."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        allowlist = [
            spelling
            for phrase in exceptions
            for spelling in (phrase, _strip_accents(phrase))
        ]
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in allowlist),
        ]:
            if words := fold(phrase):
                pattern = f" {words}" if phrase.endswith("*") else f" {words} "
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def evidence(self, folded_text: str) -> dict[str, float]:
        """Return the scaled frequency of each term matched in a folded text.

        Accents distinguish words in many languages, so accented terms match only with their accents. Unaccented
        terms also match text that has been obfuscated with added accents.
        """
        if not len(self._automaton):
            return {}
        counts = self._count(folded_text)
        if not folded_text.isascii():
            counts |= self._count(_strip_accents(folded_text))
        n_words = folded_text.count(" ") + 1
        return {term: scaled_term_frequency(n, n_words) for term, n in counts.items()}

    def _count(self, folded_text: str) -> Counter[str]:
        padded = f" {folded_text} "
        matches = [
            (end - length, term is not None, end, term)
            for end, (length, term) in self._automaton.iter(padded)
        ]
        counts, exception_end = Counter(), -1
        for _, is_term, end, term in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, padded.index(" ", end))
            elif end > exception_end:
                counts[term] += 1
        return counts
