"""Executor-side helpers for 64-bit word shingle hashes, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from zonecast.llm.texts import TextSegments, sizes_to_offsets, run_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SHINGLES_PER_PRODUCT = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `n_words`-word shingles and per-text offsets. A shorter text yields one shingle."""
    words = TextSegments.words(texts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded_offsets = sizes_to_offsets(np.maximum(words.counts, n_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[_leading_indices(padded_offsets, words.counts)] = word_hashes[words.codes]
    windows = np.zeros(len(padded) - n_words + 1, np.uint64)
    for shift in range(n_words):
        windows = windows * _GOLDEN_GAMMA + padded[shift : shift + len(windows)]
    n_windows = np.diff(padded_offsets) - n_words + 1
    return mix64(
        windows[_leading_indices(padded_offsets, n_windows)]
    ), sizes_to_offsets(n_windows)


def _leading_indices(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the indices of the first `counts[i]` elements of each group `i`."""
    return np.arange(counts.sum()) + np.repeat(
        (offsets - sizes_to_offsets(counts))[:-1], counts
    )


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_values: int, seed: int
) -> np.ndarray:
    """Return `n_values` MinHash values per text.

    Two texts match on each value with probability equal to their Jaccard similarity.
    """
    multipliers = mix64(np.arange(n_values) + (seed << 32)) | np.uint64(1)
    permuted = np.empty_like(hashes)
    minima = [
        np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), offsets[:-1])
        for factor in multipliers
    ]
    return mix64(np.stack(minima, axis=1))


def jaccard_matrix(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of the texts' shingle sets."""
    n_texts = len(offsets) - 1
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(n_texts), np.diff(offsets))[order]
    is_first = np.append(
        True, (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    )
    hashes = hashes[is_first]
    text_indices = text_indices[is_first]
    sizes = np.bincount(text_indices)

    # Only shingles that occur in multiple texts become columns of the incidence matrix.
    doc_freqs = np.diff(run_offsets(hashes))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_offsets = sizes_to_offsets(doc_freqs)
    intersections = np.zeros((n_texts, n_texts))
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        counts = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        row_indices = text_indices[
            column_offsets[start] : column_offsets[start + len(counts)]
        ]
        incidence = np.zeros((n_texts, len(counts)), np.float32)
        incidence[row_indices, np.repeat(np.arange(len(counts)), counts)] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-based node with the smallest ID in its connected component, given edges `(src[i], dst[i])`."""
    labels = np.arange(n_nodes)
    while (needs_merge := labels[src] != labels[dst]).any():
        src = labels[src[needs_merge]]
        dst = labels[dst[needs_merge]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
