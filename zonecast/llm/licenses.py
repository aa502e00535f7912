"""License detection using patience alignment of each text against license templates.

At each occurrence of a template's longest keyword, the surrounding words are aligned with the template. Coverage is
the fraction of template words that were aligned, so reflowed, commented or lightly edited copies still match.
Each row is scanned independently, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.license_templates import EQUIVALENT_WORDS, TEMPLATES
from zonecast.llm.patience import Pair, align_from_seed
from zonecast.llm.texts import apply_to_texts

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# Score penalty for each word in the text that is not in the template. Each aligned word scores 1.
_INSERTION_COST = 0.3
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("coverage", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)
_MATCHES_DDL = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, sorted `licenses`, the highest `coverage` and `matches` for each row, including duplicates.

    A match has `license`, `coverage`, `start` and `end` (code point offsets, end exclusive). Among overlapping matches,
    the highest-scoring one is kept, with ties broken by template order. Long texts are not truncated.
    A text with no match, including a null or empty one, gets empty arrays and a coverage of 0.
    """
    scanner = LicenseScanner(templates, min_coverage)
    matches = apply_to_texts("text", lambda: scanner.scan_all, _MATCHES_DDL)
    return docs.select("doc_id", matches.alias("matches")).selectExpr(
        "doc_id",
        "sort_array(array_distinct(matches.license)) AS licenses",
        "coalesce(array_max(matches.coverage), 0) AS coverage",
        "matches",
    )


def count_by_license(scanned_df: DataFrame) -> DataFrame:
    """Count documents per `license`. Documents with no detected license are counted under null."""
    licenses_df = scanned_df.select(F.explode_outer("licenses").alias("license"))
    return licenses_df.groupBy("license").agg(F.count("*").alias("n_docs"))


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return EQUIVALENT_WORDS.get(word, word)


class _Template:
    """A parsed template: its words, its keyword positions (`keys`) and the position that seeds alignment (`cue`)."""

    def __init__(self, license_id: str, template_text: str) -> None:
        self.license_id = license_id
        self.words: list[str] = []
        self.keys: list[int] = []
        for segment_idx, segment in enumerate(re.split(r"[\[\]]", template_text)):
            for word in _WORD_PATTERN.findall(segment):
                if segment_idx % 2:
                    self.keys.append(len(self.words))
                self.words.append(_normalize_word(word))
        if not self.keys:
            raise ValueError(
                f"a template of {license_id} has no key word in square brackets"
            )
        self.key_words = {self.words[pos] for pos in self.keys}
        self.cue = max(self.keys, key=lambda pos: len(self.words[pos]))


class _Match(NamedTuple):
    merit: float
    license_id: str
    coverage: float
    first_word: int
    last_word: int


class LicenseScanner:
    """Matches texts against license templates."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float
    ) -> None:
        self._templates = [_Template(*template) for template in templates]
        self._min_coverage = min_coverage
        seed_words = {template.words[template.cue] for template in self._templates}
        seed_words |= {
            variant for variant, word in EQUIVALENT_WORDS.items() if word in seed_words
        }
        self._any_cue = (
            rf"(?i)(^|\PL)({'|'.join(map(re.escape, sorted(seed_words)))})(\PL|$)"
        )

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text. A linear-time regex prefilter skips texts with no seed word."""
        seed_mask = pc.match_substring_regex(texts, self._any_cue).to_pylist()
        return pa.array(
            [
                self.scan(text.as_py()) if has_seed else []
                for text, has_seed in zip(texts, seed_mask)
            ],
            _MATCHES_ARROW_TYPE,
        )

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return (license, coverage, start, end) for each match, sorted by start offset."""
        tokens = list(_WORD_PATTERN.finditer(text))
        words = [_normalize_word(token[0]) for token in tokens]
        positions_by_word = defaultdict(list)
        for pos, word in enumerate(words):
            positions_by_word[word].append(pos)
        candidates = [
            match
            for template in self._templates
            if positions_by_word.keys() >= template.key_words
            for pos in positions_by_word[template.words[template.cue]]
            if (match := self._match_at(words, pos, template))
        ]
        is_matched, matches = bytearray(len(words)), []
        for _, license_id, coverage, first, last in sorted(
            candidates, key=lambda match: -match.merit
        ):
            if not any(is_matched[first : last + 1]):
                is_matched[first : last + 1] = b"\1" * (last + 1 - first)
                matches.append(
                    (license_id, coverage, tokens[first].start(), tokens[last].end())
                )
        return sorted(matches, key=lambda match: match[2])

    def _match_at(
        self, words: list[str], seed_pos: int, template: _Template
    ) -> _Match | None:
        # The window allows for as many insertions as there are words in the template.
        start = max(seed_pos - 2 * template.cue - 2, 0)
        window = words[start : seed_pos + 2 * (len(template.words) - template.cue) + 2]
        if not template.key_words.issubset(window):
            return None
        score, pairs = _find_best_scoring_span(
            align_from_seed(window, template.words, (seed_pos - start, template.cue))
        )
        coverage = len(pairs) / len(template.words)
        if coverage < self._min_coverage or not {pos for _, pos in pairs}.issuperset(
            template.keys
        ):
            return None
        n_missing = len(template.words) - len(pairs)
        return _Match(
            score - n_missing,
            template.license_id,
            coverage,
            start + pairs[0][0],
            start + pairs[-1][0],
        )


def _find_best_scoring_span(pairs: list[Pair]) -> tuple[float, list[Pair]]:
    """Return the score and pairs of the best contiguous span, dropping spurious alignments far from the rest."""
    best, score, span_start = (0.0, 0, 0), 0.0, 0
    for i, (text_pos, _) in enumerate(pairs):
        score -= _INSERTION_COST * (text_pos - pairs[i - 1][0] - 1) if i else 0
        if score <= 0:
            score, span_start = 0.0, i
        score += 1
        best = max(best, (score, span_start, i + 1))
    return best[0], pairs[best[1] : best[2]]
