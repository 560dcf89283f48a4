"""Tests for line deduplication against an in-memory reference implementation."""

import random

from tallyshed.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)


def expected_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def deduplicate_lines(docs):
    return apply_bitmaps(docs, build_keep_bitmaps(docs))


def test_matches_reference_on_edge_case_and_random_documents(frame):
    rng = random.Random(1)
    lines = [make_random_text(seed, 1 + seed % 4) for seed in range(3000)]
    lines += ["", "123456789", "1234567890"] * 9
    rows = make_edge_case_documents() + [
        (doc_id, "\n".join(rng.choices(lines, k=rng.choice([1, 5, 64, 65, 300]))))
        for doc_id in range(100, 140)
    ]
    assert_rows_equal(deduplicate_lines(frame(rows)), expected_line_dedup(rows))


def test_keeps_one_copy_of_line_duplicated_across_partitions(frame, no_broadcasts):
    rows = [
        (doc_id or None, f"{make_random_text(doc_id, 4)}\nAll rights reserved")
        for doc_id in range(3000)
    ]
    assert_rows_equal(deduplicate_lines(frame(rows)), expected_line_dedup(rows))


def test_bitmaps_omit_words_and_documents_without_dropped_lines(frame):
    lines = [make_random_text(seed, 5) for seed in range(300)]
    lines[191] = "a shared line"
    bitmaps = build_keep_bitmaps(frame([(1, "a shared line"), (2, "\n".join(lines))]))
    assert [(row.doc_id, row.keep) for row in bitmaps.collect()] == [
        (2, [(2, 2**63 - 1)])
    ]


def test_plan_range_partitions_once_without_python_udfs(spark):
    plan = get_physical_plan(
        deduplicate_lines(
            spark.range(9).selectExpr("id AS doc_id", "'a shared line' text")
        )
    )
    assert plan.count("rangepartitioning") == 1
    assert (
        "hashpartitioning(key_high" not in plan.split("Window")[-1]
        and "Python" not in plan
    )


def test_handles_conflicting_columns_and_empty_input(frame):
    docs = with_conflicting_columns(
        frame([(1, "a shared line"), (2, "A shared line\nrest")])
    )
    result = deduplicate_lines(docs).select("text", "n_lines", "keep")
    assert_rows_equal(result, [("a shared line", 1, "keep"), ("rest", 2, "keep")])
    assert deduplicate_lines(frame([])).isEmpty()
