"""The insults in these tests, and their obfuscated variants, are synthetic."""

from __future__ import annotations

import math
import zlib

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    frame,
    append_input_file,
    read_input,
    collect_sorted_rows,
    get_sample_dir,
)
from zonecast.llm import queries
from zonecast.llm.lexicon_training import learn_lexicon
from zonecast.llm.tables import DOCUMENTS, LABELS
from zonecast.llm.toxicity import (
    Lexicon,
    TermMatcher,
    drop_toxic_documents,
    fold,
    toxicity_score,
)

LEXICON = Lexicon(
    {"idiot": 12, "loser*": 12, "trash": 12, "scum": 12, "shut up": 12, "bête": 12},
    bias=-4,
)


def find_matched_terms(text):
    return sorted(TermMatcher(LEXICON.weights, LEXICON.exceptions).evidence(fold(text)))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        *(
            (obfuscated, ["idiot"])
            for obfuscated in [
                "1d10t",
                "ІDІОТ",
                "іdіоt",
                "ｉｄｉｏｔ",
                "id!ot!!",
                "ídïöt",
                "id​iot",
            ]
        ),
        *(
            (text, ["idiot"])
            for text in ["an idiot$$$", "(IDIOT)", "idiot-proof, said the idiot"]
        ),
        ("10$3r5 and $cum", ["loser*", "scum"]),
        ("SHUT\n  up, tr@sh", ["shut up", "trash"]),
        ("bête", ["bête"]),
        ("bete idiotic closer scumble", []),
        ("take out the tr4sh to the Trash-Can and the trash bins", []),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(text, expected):
    assert find_matched_terms(text) == expected


def test_score_depends_on_weights_term_frequency_and_length(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "idiot " * 4 + "and " * 57),
        (3, "idiot " * 4 + "and " * 9976),
        (1, ""),
    ]

    scores = collect_sorted_rows(
        create_documents_df(spark, rows, "score").select(
            "doc_id", toxicity_score("text", LEXICON).alias("score")
        )
    )

    assert [math.log(score / (1 - score)) for _, score in scores] == pytest.approx(
        [-4, -4, -4, 4, -1.6]
    )


def test_filter_keeps_non_toxic_edge_case_rows_unchanged(spark):
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (99, "you idiot")], "score"
    )

    assert collect_sorted_rows(drop_toxic_documents(docs_df, LEXICON)) == [
        (*row, "extra") for row in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_rows(
            drop_toxic_documents(create_documents_df(spark, []), LEXICON)
        )
        == []
    )


def test_words_and_stems_are_learned_from_a_bounded_sample(spark):
    insults = {0: "grumblewort", 1: "snarl{}"}
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {insults.get(i % 8, '').format(generate_text(i, 1))}",
        )
        for i in range(400)
    ]
    label_rows = [
        *((i, int(i % 8 in insults)) for i in range(400)),
        (None, 1),
        (5, None),
    ]
    labels_df = frame(spark, "doc_id bigint, toxic int", label_rows)

    lexicon = learn_lexicon(
        create_documents_df(spark, [*rows, (7, None)], "toxic"), labels_df, max_rows=200
    )

    assert {term for term, weight in lexicon.weights.items() if weight > 10} == {
        "grumbiewort",
        "snari*",
    }


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_lexicon_trained_without_both_classes_flags_nothing(spark, labels):
    docs_df = create_documents_df(spark, [(1, "idiot")])

    lexicon = learn_lexicon(docs_df, frame(spark, "doc_id bigint, toxic int", labels))

    assert collect_sorted_rows(drop_toxic_documents(docs_df, lexicon)) == [(1, "idiot")]


def test_held_out_predictions_are_accurate_despite_flipped_labels(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = {
        doc_id: toxic
        for doc_id, _, toxic in read_input(get_sample_dir("sf0.1"), LABELS)
    }
    append_input_file(
        tmp_path,
        DOCUMENTS,
        [
            row
            for row in read_input(get_sample_dir("sf0.1"), DOCUMENTS)
            if row[0] in true_labels
        ],
    )
    append_input_file(
        tmp_path,
        LABELS,
        [
            (doc_id, None, toxic ^ is_held_out(doc_id))
            for doc_id, toxic in true_labels.items()
        ],
    )

    scored_rows = collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))

    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.5)
        for doc_id, held_out, score, predicted in scored_rows
    )
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out
    ]
    assert outcomes.count((1, 1)) > 10 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 200 * outcomes.count((0, 1))
