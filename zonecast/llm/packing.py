"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece larger than 1/(k+1) and at most 1/k of the capacity is in size class k, and a class-k bin holds exactly
k pieces. This requires no search and only one open bin per class, so each task packs its own partition while
tokenizing it, without a shuffle.

Plain harmonic packing can waste up to half a bin on padding, so documents are split: if a piece would leave too much
of its slot empty, a prefix that exactly fills a slot of the next class is split off. Pieces too small for any class,
and those in bins still open at the end of the task, are concatenated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonecast.llm.texts import flatten_lists, map_text_batches, iter_text_slices
from zonecast.llm.token_ids import cached_tokenizer

_TOKEN_ID_BYTES = 4
_CONCAT_SIZE_CLASS = 0
_SEQUENCES_PER_BATCH = 512
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("size_class", pa.int32()),
        ("n_tokens", pa.int64()),
        ("tokens", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: tokens per sequence, number of size classes, and maximum padding per document."""

    capacity: int = 2048
    n_classes: int = 32
    slack: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.n_classes < 1 or self.slack < 0:
            raise ValueError(
                "capacity and n_classes must be positive, and slack must not be negative"
            )

    def piece_lengths(self, n_tokens: int) -> Iterator[int]:
        """Yield the piece lengths to split a document into. Every piece but the last fills its slot exactly."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            size_class = self.capacity // length
            if (
                size_class <= self.n_classes
                and self.capacity // size_class - length > self.slack
            ):
                length = self.capacity // (size_class + 1)
            yield length
            n_tokens -= length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `size_class` (0 if concatenated), `n_tokens`, `tokens`, `pieces`.

    `tokens` holds unpadded little-endian uint32 token ids. `eos_id` is appended to each document, so a null or empty
    text is one token. Long documents span multiple sequences. Every row is packed, including duplicates and rows
    with a null id; empty input produces no sequences. Sequence ids are unique but not consecutive.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = fill_bins(_tokenize_batches(batches, tokenizer_json, eos_id), config)
        rows = map(
            _build_sequence_row, count(TaskContext.get().partitionId() << 32), bins
        )
        while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _SEQUENCE_SCHEMA)

    # Sort within partitions so that a task retried after executor loss produces the same sequences.
    sorted_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    ).sortWithinPartitions("doc_id", "text")
    return map_text_batches(
        sorted_df, pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: `sequence_id`, `doc_id`, `start`, `length`, `doc_tokens`, `offset` and its `tokens`."""
    piece_tokens = F.expr(
        f"substring(tokens, int({_TOKEN_ID_BYTES} * `offset` + 1), int({_TOKEN_ID_BYTES} * length))"
    )
    return sequences.select("sequence_id", F.inline("pieces"), "tokens").withColumn(
        "tokens", piece_tokens
    )


class Piece(NamedTuple):
    """A slice of encoded `tokens` at token offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    tokens: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.tokens) // _TOKEN_ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the token slice [start, end), with offsets relative to this piece."""
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.tokens[start * _TOKEN_ID_BYTES : end * _TOKEN_ID_BYTES],
        )


Bin = tuple[int, list[Piece]]


def fill_bins(documents: Iterable[Piece], config: PackingConfig) -> Iterator[Bin]:
    """Pack documents into bins, yielding each bin's size class and pieces as soon as it is complete."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    concat_packer = _ConcatPacker(config.capacity)
    for document in documents:
        for start, end in pairwise(
            accumulate(config.piece_lengths(document.length), initial=0)
        ):
            piece = document.part(start, end)
            size_class = config.capacity // (end - start)
            if size_class > config.n_classes:
                yield from concat_packer.extend(piece)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
    for pieces in open_bins.values():
        for piece in pieces:
            yield from concat_packer.extend(piece)
    if concat_packer.pieces:
        yield _CONCAT_SIZE_CLASS, concat_packer.pieces


class _ConcatPacker:
    """Concatenates pieces into bins, splitting any piece that crosses a bin boundary."""

    def __init__(self, capacity: int) -> None:
        self.pieces: list[Piece] = []
        self._capacity = self._room = capacity

    def extend(self, piece: Piece) -> Iterator[Bin]:
        """Add a piece no longer than the capacity, and yield the bin if it is now full."""
        if piece.length >= self._room:
            yield _CONCAT_SIZE_CLASS, [*self.pieces, piece.part(0, self._room)]
            piece = piece.part(self._room, piece.length)
            self.pieces, self._room = [], self._capacity
        if piece.length:
            self.pieces.append(piece)
            self._room -= piece.length


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[Piece]:
    tokenizer = cached_tokenizer(tokenizer_json)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            token_ids, offsets = flatten_lists(tokenizer.encode(texts, eos_id))
            token_ids = token_ids.astype("<u4")
            for start, end in pairwise(offsets.tolist()):
                yield Piece(
                    next(doc_ids), end - start, 0, token_ids[start:end].tobytes()
                )


def _build_sequence_row(sequence_id: int, filled: Bin) -> dict:
    size_class, pieces = filled
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": n_tokens,
        "tokens": b"".join(piece.tokens for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }
