from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import queries
from zonecast.llm.sentence_pieces import PieceVocabulary, decode_pieces, encode_pieces
from zonecast.llm.tables import DOCUMENTS, tokenizer_file

MODEL_PATH = tokenizer_file(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
VOCABULARY = PieceVocabulary(MODEL_PATH.read_bytes())


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_eos=True)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\tthein.-é漢🙂", max_size=60), min_size=1, max_size=4
    )
)
def test_encode_matches_reference_tokenizer(texts):
    assert VOCABULARY.encoder(add_end=True)(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270)
            | st.sampled_from([0, 1, 2, 28705])
            | st.integers(0, 31999)
        ),
        min_size=1,
    )
)
def test_decode_matches_reference_tokenizer(token_id_lists):
    decoded = VOCABULARY.decode(pa.array(token_id_lists, pa.list_(pa.int32())))

    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in token_id_lists
    ]


def test_edge_case_and_duplicate_rows_round_trip(spark):
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = create_documents_df(spark, rows, "ids").select(
        "doc_id", encode_pieces("text", MODEL_PATH).alias("ids")
    )

    assert collect_sorted_rows(
        encoded_df.withColumn("text", decode_pieces("ids", MODEL_PATH))
    ) == [
        (doc_id, library_ids(text), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]


def test_handles_null_token_ids_and_empty_input(spark):
    token_ids_df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<int>")

    assert collect_sorted_rows(
        token_ids_df.select(decode_pieces("ids", MODEL_PATH).alias("text"))
    ) == [("",), ("a",)]
    assert (
        create_documents_df(spark, [])
        .select(encode_pieces("text", MODEL_PATH))
        .collect()
        == []
    )


def test_sample_digests_match_reference_tokenizer(spark):
    def compute_digests(ids):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )

    assert collect_sorted_rows(
        queries.piece_digests(spark, get_sample_dir("sf0.01"))
    ) == [
        (doc_id, *compute_digests(library_ids(text)))
        for doc_id, text, *_ in read_input(get_sample_dir("sf0.01"), DOCUMENTS)
    ]


def test_encoder_raises_on_mismatch_with_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(VOCABULARY, "merge", lambda word: [0])

    with pytest.raises(ValueError, match="differently"):
        VOCABULARY.encoder(add_end=False)(pa.array(["word"]))
