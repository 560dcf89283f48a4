"""Tests for CRF forward-backward marginals and word-level labelling of synthetic languages."""

from itertools import product

import numpy as np
import pytest

from tallyshed.llm.crf import LinearChainCRF
from tallyshed.llm.language_id import fit
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcdefghijkl", "bb": "ghijklmnopqr", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (i, make_random_text(i, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(40)
    ]
    edge_cases = [(None, None, "aa"), (1, "12 34", "bb"), (2, "no language", None)]
    return fit(
        with_conflicting_columns(
            frame(rows + rows[:5] + edge_cases, LABELLED_DOCUMENTS_SCHEMA)
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(3, 1)
    lengths = np.array([3, 0, 5, 1, 5])
    crf.transitions[:] = rng.normal(size=(3, 3))
    potentials = rng.random((6, 3), np.float32)
    items = rng.integers(6, size=lengths.sum())
    unary_marginals = np.zeros((len(items), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(
        np.arange(len(items)), np.cumsum(lengths[lengths > 0])[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        path_weights = potentials[items[positions], paths].prod(axis=1)
        path_weights *= np.exp(crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            unary_marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.marginals(potentials, items, lengths, pairs=True)
    assert actual[0] == pytest.approx(unary_marginals, abs=1e-5)
    assert actual[1] == pytest.approx(transition_counts, abs=1e-4)


def test_splits_code_switched_text_at_language_boundaries(frame, model):
    segments = [(30, "abcdef"), (12, "mnopqr"), (8, "абвгд")]
    text = " 123 ".join(make_random_text(900, *segment) for segment in segments)
    prediction = model.label(frame([(1, text)])).first()
    assert prediction.spans == [(0, 30, "aa"), (30, 12, "bb"), (42, 8, "cc")]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(0.6, abs=0.02),
    )


def test_learned_transitions_disambiguate_shared_word(frame, model):
    assert (model.chain.transitions.argmax(axis=1) == range(3)).all()
    docs = frame([(1, "abc fade hij bead cafe"), (2, "mop norm hij prom moon")])
    assert [row.spans for row in model.label(docs).collect()] == [
        [(0, 5, "aa")],
        [(0, 5, "bb")],
    ]


def test_long_text_is_not_truncated(frame, model):
    text = f"{make_random_text(1, 30_000, 'abcdef')} {make_random_text(2, 40_000, 'mnopqr')}"
    assert model.label(frame([(1, text)])).first().lang_pred == "bb"


def test_handles_edge_cases_conflicting_columns_and_empty_input(frame, model):
    rows = make_edge_case_documents() + [(20, "12 + 3 = 15!")]
    predictions = model.label(with_conflicting_columns(frame(rows))).collect()
    assert [row[:2] for row in predictions] == rows and predictions[0]["row"] == "row"
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS) == (0 < row.score <= 1) == has_letter
        assert has_letter or (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert model.label(frame([])).isEmpty()


@pytest.mark.parametrize(
    "rows, result", [([], ("und", 0.0)), ([(1, "a", "aa")], ("aa", 1.0))]
)
def test_fits_empty_or_single_language_training_set(frame, rows, result):
    labelled = fit(frame(rows, LABELLED_DOCUMENTS_SCHEMA)).label(
        frame([(1, "some words")])
    )
    assert_rows_equal(labelled.select("lang_pred", "score"), [result])


def test_small_sample_includes_rare_language_despite_many_duplicates(frame):
    common = [(i, make_random_text(i % 30, 20, "abcdef"), "aa") for i in range(3000)]
    rare = [(i, make_random_text(i, 20, "mnopqr"), "bb") for i in range(3)]
    assert fit(
        frame(common + rare, LABELLED_DOCUMENTS_SCHEMA), sample_documents=400
    ).languages == ["aa", "bb"]
