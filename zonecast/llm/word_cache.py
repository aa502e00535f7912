"""A per-task cache that avoids tokenizing the same word repeatedly.

About 90% of words are repeats. Texts are split at boundaries that no token can span, and only cache
misses go to the tokenizer; everything else is resolved with array lookups.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from zonecast.llm.texts import to_binary_array, to_list_array, flatten_bytes

_ID_BYTES = 4
# Python's memory overhead per dict entry, excluding the bytes of the word and its token ids.
_ENTRY_BYTES = 130


class WordCache:
    """Encodes texts word by word, caching about `max_bytes` of words and their token ids.

    `find_boundaries` takes the UTF-8 bytes of a batch of texts and returns a mask of the bytes where a word may start.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = 100_000_000,
    ) -> None:
        self._cuts = find_boundaries
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._ids: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, appending `eos_id` if given."""
        content, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(self._cuts(content), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        packed, packed_offsets = flatten_bytes(
            self._look_up(to_binary_array(content, word_offsets))
        )
        ids = packed.view(np.int32)
        offsets = (
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // _ID_BYTES
        )
        if eos_id is None:
            return to_list_array(ids, offsets)
        return to_list_array(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes, tokenizing and caching any misses."""
        if self._n_bytes > self._max_bytes:
            self._ids, self._n_bytes = {}, 0
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        if misses := [word for word in distinct_words if word not in self._ids]:
            packed = [
                array("i", ids).tobytes()
                for ids in self._encode_words(list(map(bytes.decode, misses)))
            ]
            self._ids.update(zip(misses, packed, strict=True))
            self._n_bytes += (
                sum(map(len, misses))
                + sum(map(len, packed))
                + _ENTRY_BYTES * len(misses)
            )
        return pa.array(list(map(self._ids.get, distinct_words)), pa.binary()).take(
            encoded.indices
        )
