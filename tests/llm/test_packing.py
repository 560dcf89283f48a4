"""Tests that sequence packing is lossless and its schedule matches a token-by-token simulation."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyshed.llm import recipe, tokens
from tallyshed.llm.packing import pack_documents, assemble_sequences
from tallyshed.llm.round_robin import QUANTUM_BITS, WeightedRoundRobin
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(recipe.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.TokenEncoder(tokenizer.to_str())


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.floats(0.05, 1)), min_size=1, max_size=6)
)
def test_round_robin_can_resume_from_any_offset(queues):
    scheduler = WeightedRoundRobin(*zip(*queues))
    served = [0] * len(queues)
    deficits = [0] * len(queues)
    states = [list(served)]
    while served != list(scheduler.lengths):
        for queue, length in enumerate(scheduler.lengths):
            deficits[queue] += scheduler.quanta[queue]
            while deficits[queue] >> QUANTUM_BITS and served[queue] < length:
                assert scheduler.place_of(queue, served[queue]) == sum(served)
                deficits[queue] -= 1 << QUANTUM_BITS
                served[queue] += 1
                states.append(list(served))
    assert scheduler.served(np.arange(len(states) + 1)).tolist() == states + [served]


def test_round_robin_is_exact_for_trillions_of_tokens():
    scheduler = WeightedRoundRobin([3 * 10**13, 10**13, 7, 10**9], [0.5, 0.3, 0.2, 0])
    offsets = np.array([0, 10**6, 10**13 + 1, 4 * 10**13, 4 * 10**13 + 10**9])
    assert scheduler.served(offsets).sum(axis=1).tolist() == offsets.tolist()


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(" \t\n\v\x1c\x85'sSΣİ\u0301\u030cJ1.<|>"), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [actual[i].tolist() for i in range(len(texts))] == expected


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_token_ids_match_with_full_cache_and_whitespace_preserving_tokenizer(
    monkeypatch, name
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = tokens.TokenEncoder(reference_tokenizer.to_str())
    for text in (make_random_text(seed % 3, 50) for seed in range(6)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference_tokenizer.encode(text).ids
        )


def test_packs_every_token_exactly_once_without_gaps(frame, tokenizer, no_broadcasts):
    rows = [
        (*row, [None, "a", "b", "c"][i % 4])
        for i, row in enumerate(make_edge_case_documents())
    ]
    pieces = pack_documents(
        with_conflicting_columns(frame(rows * 2, SOURCE_DOCUMENTS_SCHEMA)),
        recipe.get_tokenizer_path(),
        1,
        most_queues=2,
    )
    streams = defaultdict(list)
    sequences = defaultdict(list)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert piece.offset == len(sequences[piece.sequence_id]) and piece.length > 0
        sequences[piece.sequence_id] += decode_token_ids(piece.ids)
        streams[piece.source] += [(piece.doc_id, piece.doc_tokens, [])] * (
            piece.start == 0
        )
        doc_token_ids = streams[piece.source][-1][2]
        assert (piece.start, piece.length) == (len(doc_token_ids), len(piece.ids) // 4)
        doc_token_ids += decode_token_ids(piece.ids)

    actual = [
        (doc_id, size, tuple(ids))
        for docs in streams.values()
        for doc_id, size, ids in docs
    ]
    encoded = [(row[0], (*tokenizer.encode(row[1] or "").ids, 1)) for row in rows * 2]
    assert Counter(actual) == Counter(
        (doc_id, len(ids), ids) for doc_id, ids in encoded
    )
    assert list(sequences) == list(range(len(sequences)))
    assert {len(ids) for ids in list(sequences.values())[:-1]} == {2048}
    assembled = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(pieces, 7).collect()
    }
    assert assembled == {
        sequence_id: (ids + [7] * 2048)[:2048] for sequence_id, ids in sequences.items()
    }


def test_sequences_match_source_weights_regardless_of_partitioning(
    frame, no_broadcasts, setting
):
    weights = {"a": 0.55, "b": 0.3, "c": 0.15}
    docs = frame(
        [(i, make_random_text(i, 20 + i % 50), "aabc"[i % 4]) for i in range(200)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    pieces = pack_documents(docs, recipe.get_tokenizer_path(), 1, weights, window=64)
    token_counts = (
        pieces.groupBy("sequence_id").pivot("source", list(weights)).sum("length")
    )
    mixed_counts = np.array(
        [row[1:] for row in collect_sorted_rows(token_counts) if None not in row][:-1]
    )
    errors = mixed_counts - 64 * np.array(list(weights.values()))
    assert (
        len(mixed_counts) > 300
        and abs(errors).max() <= 2
        and abs(errors.cumsum(axis=0)).max() <= 2
    )

    setting("spark.sql.shuffle.partitions", "1")
    assert collect_sorted_rows(
        pack_documents(docs, recipe.get_tokenizer_path(), 1, weights, window=64)
    ) == collect_sorted_rows(pieces)


def get_max_token_deviation(pieces, source, window):
    """Return the largest deviation, in tokens, from the source's overall share in any full sequence."""
    rows = collect_sorted_rows(pieces.select("sequence_id", "source", "length"))
    total_tokens = sum(length for *_, length in rows)
    source_tokens = Counter()
    for sequence_id, piece_source, length in rows:
        source_tokens[sequence_id] += length * (piece_source == source)
    expected_tokens = window * source_tokens.total() / total_tokens
    return max(
        abs(source_tokens[sequence_id] - expected_tokens)
        for sequence_id in range(total_tokens // window)
    )


def test_preserves_token_share_of_long_document_among_many_sources(frame):
    rows = [(i, make_random_text(i, 20 + i % 40 * 3), f"s{i % 40}") for i in range(120)]
    docs = frame(
        [*rows, (120, make_random_text(120, 600), "long")], SOURCE_DOCUMENTS_SCHEMA
    )
    pieces = pack_documents(docs, recipe.get_tokenizer_path(), 1)
    token_counts = Counter(
        dict(collect_sorted_rows(pieces.groupBy("source").sum("length")))
    )
    for source in ("long", "s0", "s9", "s39"):
        # Each queue can have a deficit of up to one token, which the other queues fill proportionally.
        assert (
            get_max_token_deviation(pieces, source, 2048)
            <= 2 + len(token_counts) * token_counts[source] / token_counts.total()
        )


def test_preserves_token_share_of_source_with_little_text_and_many_tokens(frame):
    padded_rows = [
        (i, "the" + " " * 200 + make_random_text(i, 30), f"s{i}") for i in range(100)
    ]
    blank_rows = [(i, "", "blank") for i in range(100, 1100)]
    pieces = pack_documents(
        frame(padded_rows * 3 + blank_rows, SOURCE_DOCUMENTS_SCHEMA),
        recipe.get_tokenizer_path(),
        1,
        window=64,
    )
    assert get_max_token_deviation(pieces, "blank", 64) <= 2


def test_handles_empty_input_large_token_ids_and_unpadded_power_of_two_length(frame):
    assert pack_documents(
        frame([], SOURCE_DOCUMENTS_SCHEMA), recipe.get_tokenizer_path(), 1
    ).isEmpty()
    pieces = pack_documents(
        frame([(1, "", None), (2, None, None)], SOURCE_DOCUMENTS_SCHEMA),
        recipe.get_tokenizer_path(),
        70_000,
    )
    assert decode_token_ids(assemble_sequences(pieces).first().ids) == [70_000, 70_000]
