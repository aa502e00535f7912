"""Train a toxicity lexicon on a bounded sample of labelled documents.

Spark tests every word and stem in the sample for association with the label. The top terms are then matched with
the same logic as in scoring, and a logistic regression on those features gives their weights. Training is
language-agnostic, and scores depend only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.joins import bounded_sample
from zonecast.llm.shingles import minhash_signatures, shingle_hashes
from zonecast.llm.texts import (
    TextSegments,
    TextKernel,
    apply_to_texts,
    flatten_lists,
    map_text_batches,
    iter_text_slices,
)
from zonecast.llm.toxicity import (
    COMMON_EXCEPTIONS,
    Lexicon,
    TermMatcher,
    scaled_term_frequency,
    fold,
)
from zonecast.scratch import materialize

STEM_LENGTHS = range(4, 10)
# Minimum z-score for a term's association with the label.
MIN_ASSOCIATION = 4.0
# Standard deviation of the normal prior on a weight.
_WEIGHT_SCALE = 30.0
_CANDIDATES_PER_TERM = 40
_NEWTON_STEPS = 30


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 256,
    exceptions: Sequence[str] = COMMON_EXCEPTIONS,
) -> Lexicon:
    """Fit at most `max_terms` terms on at most `max_rows` of the documents in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and ids are ignored. Exact duplicates and most near-duplicates count once, so that the words of a
    heavily duplicated text do not all appear predictive. If their labels conflict, a toxic example is kept. Unless
    both classes are present, the lexicon is empty and classifies nothing as toxic.
    """
    sampled_labels = materialize(
        bounded_sample(labels.select("doc_id", "toxic").dropna(), "doc_id", max_rows)
    )
    normalized = apply_to_texts(
        "text", lambda: _normalize_and_fingerprint, "text string, fingerprint bigint"
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(normalized.alias("folded"), F.expr("double(int(toxic) = 1) AS toxic"))
        .groupBy("folded.fingerprint")
        .agg(F.max(F.struct("toxic", "folded.text")).alias("example"))
        .select("example.*")
    )
    n_texts, n_toxic = sample.selectExpr("count(*)", "count_if(toxic = 1)").first()
    if not 0 < n_toxic < n_texts:
        return Lexicon({}, -math.log(n_texts + 2), tuple(exceptions))
    terms = _select_top_terms(sample, n_toxic / n_texts, max_terms)
    bias, *weights = (
        _fit_weights(*_build_feature_matrix(sample, terms, exceptions))
        .round(4)
        .tolist()
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight},
        bias,
        tuple(exceptions),
    )


def _normalize_and_fingerprint(texts: pa.Array) -> pa.Array:
    normalized = pa.array(map(fold, texts.to_pylist()), pa.string())
    signatures = minhash_signatures(
        *shingle_hashes(normalized, n_words=3), n_values=2, seed=0
    )
    return pa.StructArray.from_arrays(
        [normalized, signatures.sum(axis=1).astype(np.int64)], ["text", "fingerprint"]
    )


def _select_top_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the top terms by descending association, skipping redundant stems or extensions of higher-ranked terms."""
    excess = F.sum("in_toxic") - toxic_rate * F.sum("in_all")
    z_score = excess / F.sqrt(toxic_rate * (1 - toxic_rate) * F.sum("squared"))
    ranked = (
        map_text_batches(
            sample,
            _sum_term_features,
            "term string, in_toxic double, in_all double, squared double",
        )
        .groupBy("term")
        .agg(F.round(z_score, 6).alias("association"))
        .filter(F.col("association") >= MIN_ASSOCIATION)
        .orderBy(
            F.desc("association"), F.expr("length(rtrim('*', term))").desc(), "term"
        )
        .limit(_CANDIDATES_PER_TERM * max_terms)
    )
    terms: list[str] = []
    for term, _ in ranked.collect():
        if len(terms) < max_terms and not any(
            _stem_matches(term, selected) or _stem_matches(selected, term)
            for selected in terms
        ):
            terms.append(term)
    return terms


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _sum_term_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-term partial sums of scaled term frequency for each slice of texts."""
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            slice_labels = labels[: len(texts)]
            labels = labels[len(texts) :]
            words = TextSegments.words(texts)
            word_to_text = words.owners
            for term_forms in _iter_term_forms(words.distinct):
                encoded = term_forms.dictionary_encode()
                codes = (
                    encoded.indices.fill_null(-1)
                    .to_numpy()
                    .astype(np.int64)[words.codes]
                )
                keys, counts = np.unique(
                    (codes * len(texts) + word_to_text)[codes >= 0], return_counts=True
                )
                term_indices, text_indices = np.divmod(keys, len(texts))
                features = scaled_term_frequency(counts, words.counts[text_indices])
                sums = {
                    "in_toxic": features * slice_labels[text_indices],
                    "in_all": features,
                    "squared": features**2,
                }
                sums = {
                    name: np.bincount(term_indices, values).astype(float)
                    for name, values in sums.items()
                }
                yield pa.record_batch({"term": encoded.dictionary, **sums})


def _iter_term_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems at each length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _build_feature_matrix(
    sample: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (an intercept column plus at most `max_rows` by `max_terms` values) and the labels."""

    def make_kernel() -> TextKernel:
        matcher = TermMatcher(terms, exceptions)

        def featurize(text: str) -> list[float]:
            features = matcher.evidence(text)
            return [1.0, *(features.get(term, 0.0) for term in terms)]

        return lambda texts: pa.array(
            map(featurize, texts.to_pylist()), pa.list_(pa.float32())
        )

    table = sample.select(
        apply_to_texts("text", make_kernel, "array<float>").alias("evidence"), "toxic"
    ).toArrow()
    return (
        flatten_lists(table["evidence"])[0].reshape(len(table), -1).astype(float),
        table["toxic"].to_numpy(),
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by projected Newton steps. All weights except the first (bias) are non-negative."""
    is_term = np.arange(features.shape[1]) > 0
    precision = np.where(is_term, _WEIGHT_SCALE**-2, 1e-6)
    lower_bound = np.where(is_term, 0, -np.inf)

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + precision @ weights**2 / 2

    weights = np.zeros(len(is_term))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + precision * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(precision)
        is_free = (weights > lower_bound) | (gradient < 0)
        step = np.zeros_like(weights)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (
                np.maximum(weights - step / 2**halvings, lower_bound)
                for halvings in range(6)
            ),
            key=loss,
        )
    return weights
