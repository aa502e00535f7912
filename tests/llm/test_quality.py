from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import quality, queries
from zonecast.llm.tables import DOCUMENTS, LABELS

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
GOOD_TEXT = generate_text(1, 60)
# Synthetic texts, keyed by the quality rules they fail.
TEXTS = {
    "good": GOOD_TEXT,
    "short": "a few plain words",
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "shouting": GOOD_TEXT.upper(),
    "symbols and shouting": GOOD_TEXT.upper().replace(" ", "# "),
    "cut line": f"{GOOD_TEXT}...",
    "cut line and bullet": f"• {GOOD_TEXT}...",
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_edge_case_metrics_match_reference(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a b c d e f"),
        (51, "a b c d e g"),
        (51, "a b c d e g"),
    ]

    rule_results_df = quality.evaluate_rules(
        create_documents_df(spark, rows, "n_words", "failure_bits", "measured")
    )

    assert collect_sorted_rows(rule_results_df, *BASE_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    ]


def test_sample_metrics_match_reference_and_verdicts_match_labels(spark):
    texts = {
        doc_id: text
        for doc_id, text, *_ in read_input(get_sample_dir("sf0.01"), DOCUMENTS)
    }

    verdicts = queries.quality_verdicts(spark, get_sample_dir("sf0.01")).toArrow()

    assert collect_sorted_rows(verdicts, *BASE_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts.items()
    ]
    for n_words, n_repeats, base_failed, kept in collect_sorted_rows(
        verdicts, "n_words", "n_repeat_words", "base_failed", "kept"
    ):
        assert base_failed == (n_words < 10 or 100 * n_repeats > 20 * n_words)
        assert not (base_failed and kept)
    predictions = {
        doc_id: kept
        for doc_id, failed, kept in collect_sorted_rows(
            verdicts, "doc_id", "base_failed", "kept"
        )
        if not failed
    }
    matches = [
        predictions[doc_id] == label
        for doc_id, label, _ in read_input(get_sample_dir("sf0.01"), LABELS)
        if doc_id in predictions
    ]
    assert sum(matches) > 0.99 * len(matches)


def test_policies_apply_to_stored_rule_results_without_text(spark, tmp_path):
    quality.evaluate_rules(
        create_documents_df(spark, enumerate(TEXTS.values()))
    ).write.parquet(str(tmp_path / "ledger"))
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))

    def get_passing_cases(policy):
        return [
            list(TEXTS)[doc_id]
            for (doc_id,) in collect_sorted_rows(
                quality.apply_policy(rule_results_df, policy).filter("kept"), "doc_id"
            )
        ]

    assert get_passing_cases(quality.BASE_POLICY) == [
        name for name in TEXTS if name != "short"
    ]
    assert get_passing_cases(quality.STANDARD_POLICY) == ["good", "cut line"]
    assert get_passing_cases(quality.STRICT_POLICY) == ["good"]


def test_ablation_regains_only_documents_that_pass_without_the_rule(spark):
    rule_results_df = quality.evaluate_rules(
        create_documents_df(spark, enumerate(TEXTS.values()), "source"), keys=["source"]
    )

    ablations_df = quality.compute_rule_ablations(
        rule_results_df, [quality.STANDARD_POLICY]
    ).filter("n_failing > 0")

    assert collect_sorted_rows(
        ablations_df, "rule", "n_kept", "n_failing", "n_regained", "words_regained"
    ) == [
        ("bullet_list", 2, 1, 1, 61),
        ("cut_lines", 2, 2, 1, 61),
        ("shouting", 2, 2, 1, 60),
        ("symbols", 2, 2, 1, 60),
        ("too_short", 2, 1, 1, 4),
    ]
    assert collect_sorted_rows(
        quality.summarize_failures(rule_results_df, "source")
    ) == [("extra", 7, 0b110_0000_1101, 0)]


def test_rule_is_decisive_when_removing_it_flips_the_verdict(spark):
    rule_results_df = quality.evaluate_rules(
        create_documents_df(spark, enumerate([*TEXTS.values(), None]))
    )

    decisive_df = rule_results_df.select(
        "doc_id",
        quality.STANDARD_POLICY.decisive_bits(rule_results_df.failure_bits).alias(
            "bits"
        ),
    )

    assert [bits for _, bits in collect_sorted_rows(decisive_df)] == [
        0,
        0b1,
        0b100,
        0b1000,
        0,
        0,
        0b110_0000_0000,
        0b1,
    ]


def test_ablation_report_matches_aggregated_verdicts(spark):
    verdicts = collect_sorted_rows(
        queries.quality_verdicts(spark, get_sample_dir("sf0.01")),
        "decisive_bits",
        "n_words",
    )

    report_df = queries.quality_ablations(spark, get_sample_dir("sf0.01"))

    rows = collect_sorted_rows(
        report_df, "policy_version", "rule", "n_regained", "words_regained"
    )
    for rule in quality.RULES:
        regained_word_counts = [
            n_words for bits, n_words in verdicts if bits >> rule.bit & 1
        ]
        assert (
            quality.STANDARD_POLICY.version,
            rule.name,
            len(regained_word_counts),
            sum(regained_word_counts),
        ) in rows


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = create_documents_df(
        spark,
        [(None, GOOD_TEXT), (1, GOOD_TEXT), (1, GOOD_TEXT), (2, None), (3, "")],
        "kept",
        "row",
    )

    assert collect_sorted_rows(quality.filter_by_quality(docs_df)) == [
        (doc_id, GOOD_TEXT, "extra", "extra") for doc_id in (None, 1, 1)
    ]
    assert (
        collect_sorted_rows(quality.filter_by_quality(create_documents_df(spark, [])))
        == []
    )


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError):
        quality.evaluate_rules(
            create_documents_df(spark, []),
            rules=[quality.TOO_SHORT, quality.QualityRule(0, "other", "true")],
        )
