"""End-to-end tests for the corpus pipeline, including intermediate stage outputs."""

import pytest

import corpus_pipeline
from tallyshed.llm.tables import SCHEMAS, read_table
from tallyshed.workspace import materialize
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join


def test_each_stage_processes_previous_stage_output(spark, folders, monkeypatch):
    inputs = []

    def capture_input(stage_fn):
        def wrapper(spark, docs, sf_dir):
            inputs.append(docs.orderBy("doc_id").collect())
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, folders["medium"])

    assert all(
        set(downstream) < set(upstream)
        for upstream, downstream in zip(inputs, inputs[1:])
    )
    _, non_toxic, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in rows] for rows in inputs
    )
    labels = read_table(spark, folders["medium"], "labels").collect()
    non_toxic_by_id = dict(non_toxic)
    for toxic, min_recall in ((0, 0.98), (1, 0.85)):
        is_correct = [
            (row.doc_id not in non_toxic_by_id) == toxic
            for row in labels
            if row.toxic == toxic
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert exact_deduped == sorted(
        {row[1].translate(ASCII_LOWERCASE_TABLE): row for row in non_toxic}.values()
    )
    assert near_deduped == sorted(
        {
            exact_deduped[min(component)]
            for _, _, component in brute_force_jaccard_join(exact_deduped)
        }
    )
    assert {row.doc_id for row in pieces.select("doc_id").collect()} == set(dict(mixed))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, frame, tmp_path, rows
):
    frame(
        [(None, None, 1), (4, None, 0), (5, 1, None)], SCHEMAS["labels"]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    padded = [(*row, None, None, None) for row in rows]
    docs = input_docs = with_conflicting_columns(frame(padded, SCHEMAS["documents"]))
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage_fn(spark, docs, str(tmp_path)), name)
    assert docs.isEmpty() == (not rows)
