from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import queries
from zonecast.llm.packing import PackingConfig, Piece, fill_bins
from zonecast.llm.tables import DOCUMENTS, tokenizer_file
from zonecast.llm.token_ids import cached_tokenizer

VOCABULARY = tokenizer_file(queries.PACKING_TOKENIZER).read_text(encoding="utf-8")
LIBRARY = Tokenizer.from_str(VOCABULARY)
CACHED = cached_tokenizer(VOCABULARY)


def assert_packed(pieces, rows):
    """Assert that pieces cover their documents and sequences without gaps or overlaps. Return the padding ratio."""
    token_ids = {
        doc_id: [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text, *_ in rows
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    pieces_by_doc = collect_sorted_rows(
        pieces, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    for doc_id, start, length, checksum, n_tokens in pieces_by_doc:
        assert (start, n_tokens) == (doc_offsets[doc_id], len(token_ids[doc_id]))
        assert length > 0 and checksum == zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[doc_id][start : start + length])
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_offsets[sequence_id] and offset + length <= 2048
        sequence_offsets[sequence_id] += length
    return 1 - sum(sequence_offsets.values()) / (2048 * len(sequence_offsets))


def test_packs_all_sample_tokens_with_low_padding(spark):
    pieces = queries.packed_pieces(spark, get_sample_dir("sf0.01")).toArrow()

    assert assert_packed(pieces, read_input(get_sample_dir("sf0.01"), DOCUMENTS)) < 0.01


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]

    assert_packed(
        queries.training_pieces(
            create_documents_df(spark, rows, "tokens", "offset", "length")
        ).toArrow(),
        rows,
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            queries.training_pieces(create_documents_df(spark, [(1, None)] * 2)),
            "doc_id",
            "length",
        )
        == [(1, 1)] * 2
    )
    assert (
        collect_sorted_rows(queries.training_pieces(create_documents_df(spark, [])))
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300), max_size=200),
    st.integers(1, 130),
    st.integers(1, 12),
    st.integers(0, 130),
)
def test_class_k_bin_has_k_pieces_of_that_class_and_padding_is_bounded(
    lengths, capacity, n_classes, slack
):
    unsplit_pieces = [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]

    bins = list(fill_bins(unsplit_pieces, PackingConfig(capacity, n_classes, slack)))

    for size_class, pieces in bins:
        assert sum(piece.length for piece in pieces) <= capacity
        assert (
            not size_class
            or [capacity // piece.length for piece in pieces]
            == [size_class] * size_class
        )
    assert sum(piece.length for _, pieces in bins for piece in pieces) == sum(lengths)
    remainder_padding = sum(
        capacity % size_class for size_class, _ in bins if size_class
    )
    assert (
        capacity * len(bins) - sum(lengths)
        < slack * len(lengths) + remainder_padding + capacity
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.text("  \n\t\xa0 \x85aé's.,!1", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [
        encoding.ids
        for encoding in LIBRARY.encode_batch(texts, add_special_tokens=False)
    ]

    assert CACHED.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_cached_tokenizers_match_reference_when_cache_is_full(name, monkeypatch):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    texts = EDGE_CASE_TEXTS[1:-2]
    cached = cached_tokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    monkeypatch.setattr(cached, "_max_bytes", 0)

    for _ in range(2):
        assert cached.encode(pa.array(texts)).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
