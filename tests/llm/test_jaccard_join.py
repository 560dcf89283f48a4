"""Tests for the Jaccard similarity join against a brute-force comparison of shingle sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshed.llm import tiles
from tallyshed.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tallyshed.llm.skip_join import BlockIndex, Tile
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ASCII_LOWERCASE_TABLE,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, width=5, percent=80):
    """Return each row's shingle count, degree and connected component (as row indices)."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= percent * (
                len(left) + len(right) - overlap
            ):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                if components[i] is not components[j]:
                    for member in (merged := components[i] | components[j]):
                        components[member] = merged
    return list(zip(map(len, shingle_sets), degrees, components))


def get_min_doc_id(rows, component):
    return min((rows[i][0] for i in component if rows[i][0] is not None), default=None)


def make_near_duplicate_documents():
    """Build a corpus with edit chains, texts differing at one position and many exact duplicates."""
    rng, texts = random.Random(4), []
    for cluster in range(25):
        variants = [
            make_random_text(cluster + 50, rng.choice([6, 20, 50, 60, 120])).split()
        ]
        for _ in range(150 if cluster == 0 else rng.randrange(20)):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                "abc", k=rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    for prefix_words in (40, 28):
        texts += [
            f"{make_random_text(prefix_words, prefix_words)} {i % 8} a b c"
            for i in range(10)
        ]
        texts += [
            f"{make_random_text(prefix_words + 1, prefix_words)} {i % 8} a b c"
            for i in range(10)
        ]
        texts += [make_random_text(prefix_words, prefix_words)]
    texts += [texts[3]] * 300
    rng.shuffle(texts)
    return make_edge_case_documents() + list(enumerate(texts, 100))


@pytest.mark.parametrize("width, percent, slice_size", [(5, 80, 3000), (2, 55, 4000)])
def test_components_and_degrees_match_brute_force(
    frame, no_broadcasts, width, percent, slice_size
):
    rows = make_near_duplicate_documents()
    expected = [
        (row[0], size, get_min_doc_id(rows, component), degree)
        for row, (size, degree, component) in zip(
            rows, brute_force_jaccard_join(rows, width, percent)
        )
    ]
    assert_rows_equal(
        cluster_near_duplicates(frame(rows), width, percent, slice_size), expected
    )


def test_keeps_one_row_per_component_with_all_columns(frame):
    rows = make_near_duplicate_documents()
    components = {
        frozenset(component) for _, _, component in brute_force_jaccard_join(rows)
    }
    deduplicated = drop_near_duplicates(with_conflicting_columns(frame(rows))).drop(
        "text"
    )
    assert_rows_equal(
        deduplicated,
        [
            (get_min_doc_id(rows, component), *CONFLICTING_COLUMNS)
            for component in components
        ],
    )


def test_large_cluster_of_minor_edits_is_linked_without_tiles(frame, monkeypatch):
    tile_dfs, original_tiled = [], tiles.tiled
    monkeypatch.setattr(
        tiles,
        "tiled",
        lambda *args: tile_dfs.append(original_tiled(*args)) or tile_dfs[-1],
    )
    rng, rows = random.Random(6), []
    for doc_id in range(3000):
        words = make_random_text(1, 250).split()
        for position in rng.sample(range(250), 2):
            words[position] = str(rng.randrange(20))
        rows.append((doc_id, " ".join(words)))
    assert_rows_equal(
        cluster_near_duplicates(frame(rows)),
        [(doc_id, 246, 0, 2999) for doc_id, _ in rows],
    )
    assert tile_dfs[0].isEmpty()


def test_handles_empty_input_and_blank_documents(frame):
    assert cluster_near_duplicates(frame([])).isEmpty()
    assert_rows_equal(
        cluster_near_duplicates(frame([(1, None), (2, " ")])),
        [(1, 0, 1, 0), (2, 0, 2, 0)],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(30, 100)
)
def test_tile_finds_each_similar_pair_once(shingle_sets, percent):
    shingle_sets.sort(key=len)
    table = {
        "size": [len(shingles) for shingles in shingle_sets],
        "shared": [sorted(shingles) for shingles in shingle_sets],
        "posted": [
            list(range(len(shingles) + -percent * len(shingles) // 100 + 1))
            for shingles in shingle_sets
        ],
    }
    links = Tile(pa.table(table), percent).links()
    assert sorted((i, j) for i, neighbors in links for j in neighbors) == [
        (i, j)
        for i, left in enumerate(shingle_sets)
        for j, right in enumerate(shingle_sets[:i])
        if 100 * len(left & right) >= percent * len(left | right)
    ]


def test_block_index_applies_length_and_position_filters():
    entries = [
        (100, 0),
        (100, 11),
        (100, 12),
        (100, 19),
        (79, 0),
        (80, 0),
        (80, 1),
        (101, 0),
    ]
    index = BlockIndex(
        np.array([(i, 7, *entry) for i, entry in enumerate(entries)]), 80
    )
    assert index.probe(np.array([(9, 7, 100, 0)])).tolist() == [0, 1, 5]
    assert index.probe(np.array([(9, 7, 100, 12)])).tolist() == [5]
