"""Tests that Order MinHash matches a per-slot reference implementation and is sensitive to edits."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyshed.llm.order_minhash import signature_similarity, order_minhash, to_hex
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)


def compute_similarities(frame, pairs, **options):
    left, right = (order_minhash(col(name), **options) for name in ("one", "other"))
    similarities = frame(pairs, "one string, other string").select(
        signature_similarity(left, right)
    )
    return [row[0] for row in similarities.collect()]


def test_each_slot_hashes_lowest_ranked_kmers_in_text_order(frame):
    def evaluate(expression, rows, schema):
        return [row[0] for row in frame(rows, schema).selectExpr(expression).collect()]

    words = random.Random(3).choices("abcd", k=200)
    bigrams = list(zip(words, words[1:]))
    kmers = evaluate(
        "xxhash64(xxhash64(a), xxhash64(b))", bigrams, "a string, b string"
    )
    counts, occurrences = Counter(), []
    for kmer in kmers:
        occurrences.append((kmer % 2**64 >> 31, counts[kmer]))
        counts[kmer] += 1
    ranks = evaluate(
        "shiftrightunsigned(xxhash64(0, k, n), 31)", occurrences, "k bigint, n int"
    )
    slot_kmers = []
    for slot in range(16):
        min_positions = sorted(
            range(len(kmers)), key=lambda i: (ranks[i] - slot * 2**29) % 2**33
        )[:3]
        slot_kmers.append(([kmers[i] for i in sorted(min_positions)],))

    signature = order_minhash(col("text"), k=2, chosen=3, slots=16)
    actual = frame([(1, " ".join(words))]).select(signature).first()[0]
    assert actual == evaluate("hash(t)", slot_kmers, "t array<bigint>")


def test_similarity_decreases_with_more_edits(frame):
    words = make_random_text(1, 2000).split()
    edited = [
        " ".join(
            "edit" if position % interval == 0 else word
            for position, word in enumerate(words, 1)
        )
        for interval in (9999, 200, 40, 12, 2)
    ]
    scores = compute_similarities(
        frame, [(" ".join(words), text) for text in edited], slots=512
    )
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_similarity_is_sensitive_to_order_and_repetition(frame):
    first = make_random_text(1, 1500)
    second = make_random_text(2, 1500)
    swapped = [(f"{first} {second}", f"{second} {first}")]
    assert compute_similarities(frame, swapped, chosen=1, slots=256)[0] > 0.95
    assert 0.35 < compute_similarities(frame, swapped, chosen=2, slots=256)[0] < 0.65
    assert (
        compute_similarities(frame, [(first, f"{first} {first} {first}")], slots=256)[0]
        < 0.3
    )


def test_character_kmers_support_text_without_spaces(frame):
    text = make_random_text(1, 300).replace(" ", "")
    assert (
        0.7
        < compute_similarities(
            frame, [(text, text[:700] + text[720:])], unit="characters"
        )[0]
        <= 1
    )


def test_edge_case_signatures_are_full_length_and_match_only_for_equal_words(frame):
    docs = with_conflicting_columns(frame(make_edge_case_documents()))
    result = docs.select("text", to_hex(order_minhash(col("text"))))
    signatures = dict(map(tuple, result.collect()))
    assert {len(signature) for signature in signatures.values()} == {512}
    assert signatures[None] == signatures[""] != signatures["one"] == signatures["ONE"]
    assert "Python" not in get_physical_plan(result).replace(
        "applySchemaToPythonRDD", ""
    )
    assert frame([]).select(order_minhash(col("text"))).isEmpty()


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        order_minhash(col("text"), k=0)
