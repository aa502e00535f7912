"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each word is split into characters. A priority queue holds every adjacent pair that forms a piece, highest score first
and leftmost on ties. The top pair is merged and the new adjacent pairs are queued, until the queue is empty.
In each Arrow batch, every word encoded this way is validated against the sentencepiece library, and a
mismatch fails the job. Encoding and decoding are column functions: one result per row, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from zonecast.llm.texts import (
    TextKernel,
    apply_to_texts,
    flatten_bytes,
    flatten_lists,
    run_offsets,
)
from zonecast.llm.word_cache import WordCache

_SPACE_MARK = "▁"
# No piece contains this character, so it can delimit words that are sent to the library as a single text.
_SEPARATOR = "\0"
_WORDS_PER_CHECK = 32
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_IDS_PER_SLICE = 1_000_000
# Any normalisation of case, width, composition or whitespace would alter this text.
_NORMALISATION_PROBE = "  Ａ\tﬁ  é\n "


def encode_pieces(
    text: Column | str, model_file: str | Path, add_end: bool = True
) -> Column:
    """Encode text as `array<int>` token IDs, without truncation. A null or empty text yields only EOS, if enabled.

    The model is read on the driver and serialized with the tasks, so executors do not need the file.
    """
    model = _read_model(model_file)
    return apply_to_texts(
        text, lambda: PieceVocabulary(model).encoder(add_end), "array<int>"
    )


def decode_pieces(ids: Column | str, model_file: str | Path) -> Column:
    """Decode lists of token IDs to text. Control IDs, null IDs and null lists decode to the empty string.

    As in the library, each invalid UTF-8 byte becomes U+FFFD, and an out-of-range ID raises an error.
    """
    model = _read_model(model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceVocabulary(model)
        for id_lists in batches:
            slice_indices = flatten_lists(id_lists)[1][1:] // _IDS_PER_SLICE
            for start, end in pairwise(run_offsets(slice_indices)):
                yield vocabulary.decode(id_lists[start:end])

    return F.arrow_udf(decode, "string")(F.array_compact(ids))


def encode_and_decode(text: Column | str, model_file: str | Path) -> Column:
    """Return a struct of the token `ids` (including EOS) and their `decoded` text, using a single Python UDF."""
    model = _read_model(model_file)

    def create_kernel() -> TextKernel:
        vocabulary = PieceVocabulary(model)
        encode = vocabulary.encoder(add_end=True)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return round_trip

    return apply_to_texts(text, create_kernel, "ids array<int>, decoded string")


def _read_model(model_file: str | Path) -> bytes:
    """Read and validate the model bytes, so that an unsupported model fails before any task starts."""
    model = Path(model_file).read_bytes()
    PieceVocabulary(model)
    return model


class PieceVocabulary:
    """A SentencePiece model's pieces and scores. The whitespace marker is stored internally as a plain space."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.vocab_size()))
        self._ids: dict[str, int] = {}
        self._priorities: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._is_control = np.array(processor.is_control(all_ids))
        surface_forms, initial_forms = [], []
        entries = zip(
            processor.id_to_piece(all_ids),
            processor.get_score(all_ids),
            processor.is_byte(all_ids),
        )
        for piece_id, (piece, score, is_byte) in enumerate(entries):
            if is_byte:
                surface_form = initial_form = bytes.fromhex(piece[3:5])
                self._byte_ids[surface_form[0]] = piece_id
            elif self._is_control[piece_id] or piece_id == processor.unk_id():
                surface_form = initial_form = processor.decode([piece_id]).encode()
            else:
                piece = piece.replace(_SPACE_MARK, " ")
                self._ids[piece], self._priorities[piece] = piece_id, -score
                surface_form = piece.encode()
                initial_form = piece.removeprefix(" ").encode()
            surface_forms.append(surface_form)
            initial_forms.append(initial_form)
        # The second half is used to decode a text's first piece, and omits the leading space added by encoding.
        self._spellings = pa.array(surface_forms + initial_forms, pa.binary())
        self._may_merge = np.zeros((256, 256), bool)
        self._may_merge[
            tuple(
                zip(*{pair for piece in self._ids for pair in pairwise(piece.encode())})
            )
        ] = True
        self._may_merge[:, _CONTINUATION_BYTES] = True
        self._require_supported()

    def _require_supported(self) -> None:
        if len(self._byte_ids) != 256:
            raise ValueError("the model must have byte fallback")
        if self._library.normalize(
            _NORMALISATION_PROBE
        ) != f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "the model must leave texts as they are, but for a leading space"
            )
        if any(_SEPARATOR in piece for piece in self._ids):
            raise ValueError("the model's pieces must not hold the null character")

    def encoder(self, add_end: bool) -> TextKernel:
        """Return a function that encodes texts as token IDs and caches the results per word."""
        cache = WordCache(self._word_starts, self._encode_checked)
        eos_id = self._library.eos_id() if add_end else None

        def encode(texts: pa.Array) -> pa.Array:
            prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            prefixed = pc.binary_join_element_wise(
                prefix, pc.replace_substring(texts, _SPACE_MARK, " "), ""
            )
            return cache.encode(prefixed, eos_id)

        return encode

    def merge(self, word: str) -> list[int]:
        """Apply BPE merges to one word and return its token IDs, in O(n log n) time for a word of length n."""
        get_priority = self._priorities.get
        size = len(word)
        # Symbols form a linked list indexed by start offset. An end offset past the word marks a removed symbol.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (priority, start, start + 2)
            for start in range(size - 1)
            if (priority := get_priority(word[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if middle >= end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, size + 1, start
            if (
                start
                and (priority := get_priority(word[prev_starts[start] : end]))
                is not None
            ):
                heappush(heap, (priority, prev_starts[start], end))
            if (
                end < size
                and (priority := get_priority(word[start : ends[end]])) is not None
            ):
                heappush(heap, (priority, start, ends[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = word[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, splitting between characters that are never adjacent in any piece."""
        return ~self._may_merge[np.roll(content, 1), content]

    def _encode_checked(self, words: list[str]) -> Iterator[list[int]]:
        separator_ids = [self._byte_ids[ord(_SEPARATOR)]]
        for start in range(0, len(words), _WORDS_PER_CHECK):
            batch = words[start : start + _WORDS_PER_CHECK]
            encoded = list(map(self.merge, batch))
            _leading_space, *expected = self._library.encode(
                _SEPARATOR + _SEPARATOR.join(batch)
            )
            if (
                list(chain.from_iterable(separator_ids + ids for ids in encoded))
                != expected
            ):
                raise ValueError(
                    "sentencepiece encodes a word differently; is the model of merge type?"
                )
            yield from encoded

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids, offsets = flatten_lists(id_lists)
        n_pieces = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < n_pieces:
            raise ValueError("an id lies outside the vocabulary")
        is_control = self._is_control[ids]
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        form_indices = ids.copy()
        form_indices[first_positions[first_positions < offsets[1:]]] += n_pieces
        content, piece_offsets = flatten_bytes(self._spellings.take(form_indices))
        # Bytes do not combine into a character across a control ID.
        breaks = np.union1d(offsets, np.flatnonzero(is_control))
        runs = [
            _decode_utf8(content[start:end].tobytes())
            for start, end in pairwise(piece_offsets[breaks])
        ]
        return pa.array(
            ["".join(runs[a:b]) for a, b in pairwise(np.searchsorted(breaks, offsets))],
            pa.string(),
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))
