"""End-to-end tests for the corpus pipeline. The insults and the password are synthetic test data."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.llm.test_packing import assert_packed
from tests.support import append_input_file, collect_sorted_rows
from zonecast.llm.tables import DOCUMENTS, LABELS
from zonecast.scratch import materialize
from zonecast.sources.tables import load_table

CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)} | {
    100: generate_text(100, 30_000)
}
LOW_QUALITY_DOCS = {
    200: None,
    201: "",
    202: generate_text(202, 80).upper(),
    203: "again and again " * 40,
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} you 1d10t" for doc_id in range(300, 325)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1],
    401: f"{CLEAN_DOCS[2]} more",
    402: f"more {CLEAN_DOCS[100]}",
}
DOCS_WITH_SECRETS = {500: f"{generate_text(500, 80)} password=made-up-for-a-test"}
EXPECTED_DOCS = CLEAN_DOCS | {500: f"{generate_text(500, 80)} password=[REDACTED]"}


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    append_input_file(
        tmp_path,
        DOCUMENTS,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
    )
    append_input_file(
        tmp_path,
        LABELS,
        [(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS],
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    docs = load_table(spark, data_dir, DOCUMENTS)
    expected_by_stage = [
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS,
        CLEAN_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS,
        CLEAN_DOCS | DOCS_WITH_SECRETS,
        EXPECTED_DOCS,
    ]

    for (_, stage), expected_texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(
            stage(
                spark,
                docs.selectExpr("*", "1 AS row", "1 AS kept", "1 AS findings"),
                data_dir,
            )
        )

        assert docs.dtypes == list(DOCUMENTS.types.items())
        assert set(collect_sorted_rows(docs)) == {
            (doc_id, text, None, "web", len(text))
            for doc_id, text in expected_texts.items()
        }


def test_pipeline_packs_cleaned_documents(spark, data_dir):
    assert_packed(corpus_pipeline.run(spark, data_dir).toArrow(), EXPECTED_DOCS.items())


def test_empty_input_produces_no_pieces(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        append_input_file(tmp_path, table, [])

    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
