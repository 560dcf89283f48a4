"""Tests for exact deduplication against an in-memory reference that groups by full text."""

from collections import defaultdict

import pytest

from tallyshed.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.compare import assert_rows_equal, get_max_partition_fraction
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ASCII_LOWERCASE_TABLE,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)


def mark_expected_duplicates(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate(ASCII_LOWERCASE_TABLE)].append(row)
    for group in groups.values():
        group.sort(key=lambda row: (row[0] is not None, row[0] or 0), reverse=True)
        for rank, row in enumerate(group):
            yield *row, group[0][0], len(group), rank == 0


@pytest.mark.parametrize("prefix_chars, sieve_words", [(256, 1 << 20), (1, 1)])
def test_groups_are_exact_regardless_of_prefilter_precision(
    frame, prefix_chars, sieve_words
):
    prefix = make_random_text(1, 100)
    rows = make_edge_case_documents() + [
        (20, prefix + " a"),
        (21, prefix + " b"),
        (22, prefix + " A"),
    ]
    assert_rows_equal(
        mark_exact_duplicates(frame(rows), prefix_chars, sieve_words),
        mark_expected_duplicates(rows),
    )


def test_only_texts_with_same_length_and_prefix_are_candidates(frame):
    rows = [(1, "abcd-1"), (2, "ABCD-2"), (3, "wxyz-1"), (4, "abcd-12")]
    candidates = flag_duplicate_candidates(frame(rows), 4, 1 << 20).filter("suspect")
    assert_rows_equal(candidates.select("row.doc_id"), [(1,), (2,)])


def test_preserves_columns_with_conflicting_names(frame):
    docs = with_conflicting_columns(frame([(1, "a"), (2, "A"), (2, "A")]))
    assert_rows_equal(drop_exact_duplicates(docs), [(2, "A", *CONFLICTING_COLUMNS)])
    assert_rows_equal(
        mark_exact_duplicates(docs).select("kept"), [(True,), (False,), (False,)]
    )


def test_handles_empty_input(frame):
    result = mark_exact_duplicates(frame([]))
    assert result.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    assert result.isEmpty()


def test_large_duplicate_group_does_not_skew_partitions(spark, no_broadcasts):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'the same text' AS text")
    result = mark_exact_duplicates(docs)
    assert get_max_partition_fraction(result) < 0.35
    assert_rows_equal(
        result.filter("kept").drop("text"), [(29_999, 29_999, 30_000, True)]
    )
