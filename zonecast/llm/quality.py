"""Document quality rules, with results stored as a failure bitmask.

Each text is scanned once to compute its metrics. Each rule is a predicate on those metrics and maps to one bit of
`failure_bits`. A policy is a pair of bitmasks, so evaluating another policy or running a rule ablation
needs only the rule results (a few dozen bytes per document) and never rereads the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.texts import TextSegments, apply_to_texts

REPEAT_WINDOW = 5

QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words inside five-word windows that occur twice or more, the first time included",
    "n_lines": "lines that hold a word",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_garbled_words": "words with a replacement or control character",
    "top_word_count": "occurrences of the most frequent word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_cut_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics. Stored results depend on `bit` (0 to 62), so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_if: str


TOO_SHORT = QualityRule(0, "too_short", "n_words < 10")
REPEATED_PASSAGES = QualityRule(
    1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"
)
TOO_MANY_SYMBOLS = QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words")
EXCESSIVE_UPPERCASE = QualityRule(3, "shouting", "100 * n_capital_words > 50 * n_words")
DOMINANT_WORD = QualityRule(
    4,
    "one_word_dominates",
    "top_word_count > 10 AND 100 * top_word_count > 30 * n_words",
)
GARBLED = QualityRule(5, "garbled", "100 * n_garbled_words > 10 * n_words")
REPEATED_LINES = QualityRule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
ABNORMAL_WORD_LENGTH = QualityRule(
    7, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
LOW_ALPHA_RATIO = QualityRule(8, "few_letters", "100 * n_letter_words < 80 * n_words")
BULLET_LIST = QualityRule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines")
TRUNCATED_LINES = QualityRule(10, "cut_lines", "100 * n_cut_lines > 30 * n_lines")

JUNK_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    TOO_MANY_SYMBOLS,
    EXCESSIVE_UPPERCASE,
    DOMINANT_WORD,
    GARBLED,
)
STYLE_RULES = (
    REPEATED_LINES,
    ABNORMAL_WORD_LENGTH,
    LOW_ALPHA_RATIO,
    BULLET_LIST,
    TRUNCATED_LINES,
)
RULES = (*JUNK_RULES, *STYLE_RULES)


def build_rule_mask(rules: Sequence[QualityRule]) -> int:
    """Return a bitmask with only the given rules' bits set."""
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no `fatal` rule and at most `tolerated` of the `warnings`."""

    version: str
    fatal: tuple[QualityRule, ...]
    warnings: tuple[QualityRule, ...] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return a boolean column that is true where the failure bits pass this policy."""
        n_warnings = F.bit_count(bits.bitwiseAND(build_rule_mask(self.warnings)))
        return (bits.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )

    def decisive_bits(self, bits: Column) -> Column:
        """Return a bitmask of the rules whose individual removal would let a rejected document pass.

        The mask is 0 if there is no such rule or the document already passes.
        """
        masks = sorted(
            {build_rule_mask([rule]) for rule in (*self.fatal, *self.warnings)}
        )
        return _build_bitmask(
            (mask, ~self.keeps(bits) & self.keeps(bits.bitwiseAND(~mask)))
            for mask in masks
        )


BASE_POLICY = QualityPolicy("base-1", fatal=(TOO_SHORT, REPEATED_PASSAGES))
STANDARD_POLICY = QualityPolicy(
    "standard-1", fatal=JUNK_RULES, warnings=STYLE_RULES, tolerated=1
)
STRICT_POLICY = QualityPolicy("strict-1", fatal=RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the `keys`, metrics and `failure_bits` for every input row, including duplicates, without a shuffle.

    Texts are never truncated. A null or empty text has all-zero metrics and counts as too short.
    """
    metrics = docs.select(
        F.struct(*keys).alias("keys"), _text_metrics("text").alias("measured")
    )
    with_bits = metrics.select("keys", "measured.*").withColumn(
        "failure_bits", _failure_bits(rules)
    )
    return with_bits.select("keys.*", *QUALITY_METRICS, "failure_bits")


def apply_policy(
    results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the rule results, overwriting any existing values."""
    return results.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Each row is passed through as a struct to avoid a join."""
    results = evaluate_rules(
        docs.select(F.struct("*").alias("row"), "text"),
        ["row"],
        (*policy.fatal, *policy.warnings),
    )
    return apply_policy(results, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    results: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count failing documents and the documents and words recovered by removing the rule."""
    bits = F.col("failure_bits")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            (bits.bitwiseAND(build_rule_mask([rule])) != 0).alias("fails"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(~build_rule_mask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.warnings)
    ]
    # Documents with the same bitmask have the same outcome, so run the ablations on a histogram of a few hundred rows.
    histogram = results.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    return (
        histogram.select("n_docs", "n_words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(kept, n_docs, 0)) AS n_kept"),
            F.expr("sum(if(fails, n_docs, 0)) AS n_failing"),
            F.expr("sum(if(kept_without AND NOT kept, n_docs, 0)) AS n_regained"),
            F.expr("sum(if(kept_without AND NOT kept, n_words, 0)) AS words_regained"),
        )
    )


def summarize_failures(results: DataFrame, group_col: str) -> DataFrame:
    """For each group (e.g. source), return bitmasks of the rules failed by any document and by all documents."""
    return results.groupBy(group_col).agg(
        F.count("*").alias("n_docs"),
        F.bit_or("failure_bits").alias("failed_by_some"),
        F.bit_and("failure_bits").alias("failed_by_all"),
    )


def _failure_bits(rules: Sequence[QualityRule]) -> Column:
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(set(rules)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    return _build_bitmask((1 << rule.bit, F.expr(rule.fails_if)) for rule in rules)


def _build_bitmask(conditions: Iterable[tuple[int, Column]]) -> Column:
    bits = (F.when(condition, mask).otherwise(0) for mask, condition in conditions)
    return reduce(
        lambda left, right: left.bitwiseOR(right), bits, F.lit(0).cast("bigint")
    )


def _text_metrics(text: Column | str) -> Column:
    return apply_to_texts(
        text,
        lambda: _compute_metrics,
        ", ".join(f"{name} bigint" for name in QUALITY_METRICS),
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    line_text_indices, _ = _count_occurrences(lines)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, *_count_occurrences(words))
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.counts
        - np.bincount(line_text_indices, minlength=len(texts)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": lines.counts,
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_capital_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_garbled_words": words.total(
            pc.match_substring_regex(words.distinct, r"[\p{Cc}\x{FFFD}]")
        ),
        "top_word_count": top_word_count,
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(lines.distinct, r"^\s*[-*•‣▪]\s")
        ),
        "n_cut_lines": lines.total(
            pc.match_substring_regex(lines.distinct, r"(\.\.\.|…)\s*$")
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in QUALITY_METRICS], list(QUALITY_METRICS)
    )


def _count_occurrences(segments: TextSegments) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, segment) pair."""
    n_distinct = max(len(segments.distinct), 1)
    keys, counts = np.unique(
        segments.owners * n_distinct + segments.codes, return_counts=True
    )
    return keys // n_distinct, counts


def _count_repeat_words(words: TextSegments) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time and pruned once unique. Comparison is exact to avoid hash collisions.
    """
    text_indices = words.owners
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.bounds[text_indices + 1]
    )
    groups = text_indices[starts]
    for shift in range(REPEAT_WINDOW):
        keys = groups * len(words.distinct) + words.codes[starts + shift]
        _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = sizes[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))
