"""Tests for toxicity feature extraction and predictions on unseen text. All toxic terms are made up."""

import random

import pyarrow as pa
import pytest

from tallyshed.llm.toxicity import fit
from tallyshed.llm.toxicity_features import FEATURE_NAMES, dense_features
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, num_words=40):
    rng = random.Random(seed)
    words = make_random_text(seed, num_words).split()
    for _ in range(rng.randint(1, 4)):
        words.insert(
            rng.randrange(num_words),
            rng.choice(["blorf", "snargle" + make_random_text(seed, 1)]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(frame):
    docs = [
        (i, make_random_text(i, 20 + i % 60) if i % 5 else make_toxic_text(i))
        for i in range(100, 700)
    ]
    docs += [(i, make_toxic_text(i, 12_000)) for i in range(700, 760, 5)]
    docs += [(i, make_random_text(i, 12_000)) for i in range(701, 760) if i % 5]
    docs += [(i, make_toxic_text(5)) for i in range(20_000, 22_000, 5)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs]
    labels += labels[:9] + [(None, 1), (101, None), (100, 0), (1, 0), (9999, 1)]
    return fit(
        with_conflicting_columns(frame(docs + make_edge_case_documents())),
        frame(labels, LABELS_SCHEMA),
        trees=5,
    )


def features(*texts):
    matrix = dense_features(pa.array(texts), {"blorf ": 0.95, "snarg": 0.55})
    return [dict(zip(FEATURE_NAMES, row)) for row in matrix]


def test_terms_match_whole_words_stems_and_obfuscated_spellings():
    whole_word, suffixed, stem, obfuscated, empty = features(
        "Blorf!", "blorfs", "snargled", "b.l0rf", ""
    )
    assert (
        whole_word["hits_0.92"]
        and whole_word["exclamations"]
        and not whole_word["obfuscated"]
    )
    assert not suffixed["hits_0.35"]
    assert stem["density_0.5"] and not stem["density_0.65"]
    assert obfuscated["hits_0.92"] and obfuscated["obfuscated_hits"]
    assert not any(empty.values())


def test_second_person_proximity_and_uppercase_features():
    near, far, _, next_text = features(
        "YOU ARE A BLORF", "you a b c d e blorf", "you", "blorf"
    )
    assert near["aimed_hits"] and near["shouted"] and near["capitals"]
    assert far["second_person"] and not (
        far["aimed_hits"] or far["shouted"] or far["capitals"]
    )
    assert not next_text["aimed_hits"]


def test_classifies_unseen_texts(frame, model):
    rows = [
        (i, make_random_text(i, 50) if i % 2 else make_toxic_text(i))
        for i in range(1000, 1200)
    ]
    rows += [
        (2000, f"{make_random_text(1, 40)} bl0rf"),
        (2002, f"{make_random_text(1, 50_000, 'xyz')} snargleoid"),
    ]
    predicted = model.score(frame(rows)).select("doc_id", "predicted")
    assert_rows_equal(predicted, [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows])


def test_duplicated_toxic_text_does_not_bias_model_against_benign_words(frame, model):
    assert model.score(frame([(1, make_random_text(5, 40))])).first().predicted == 0


def test_scores_edge_cases_and_preserves_non_toxic_rows(frame, model):
    docs = with_conflicting_columns(
        frame(make_edge_case_documents() + [(None, make_toxic_text(1))] * 2)
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert_rows_equal(
        model.drop_toxic(docs),
        [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_documents()],
    )
    assert get_physical_plan(model.drop_toxic(docs)).count(") ArrowEvalPython") == 1
    assert model.score(frame([])).isEmpty()


def test_scores_are_calibrated_with_noisy_labels(frame):
    docs = [
        (i, make_random_text(i, 20).upper() if i % 2 else make_random_text(i, 20))
        for i in range(3000)
    ]
    labels = [(i, int(i % 20 in (0, 1, 3, 5, 7, 9, 11))) for i in range(3000)]
    model = fit(frame(docs), frame(labels, LABELS_SCHEMA), sample_rows=2500, trees=3)
    means = (
        model.score(frame(docs))
        .selectExpr("doc_id % 2 AS loud", "score")
        .groupBy("loud")
        .avg()
    )
    assert {row[0]: row[-1] for row in means.collect()} == pytest.approx(
        {0: 0.1, 1: 0.6}, abs=0.06
    )


@pytest.mark.parametrize("labels, result", [([], (0.0, 0)), ([(1, 1)], (1.0, 1))])
def test_falls_back_to_prior_with_fewer_than_two_classes(frame, labels, result):
    docs = frame([(1, "a"), (2, None)])
    scored = fit(docs, frame(labels, LABELS_SCHEMA)).score(docs)
    assert_rows_equal(scored.select("score", "predicted"), [result] * 2)
