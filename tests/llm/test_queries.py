"""Tests for the built-in corpus queries against reference SQL or expected invariants."""

import zlib

import pytest
from pyspark.sql.functions import col, when

from tallyshed.llm import queries, queries_sql, recipe
from tallyshed.llm.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import write_edge_case_corpus


@pytest.mark.parametrize("tables", ["odd", "medium"])
@pytest.mark.parametrize("name", ["repeated_lines", "exact_copies", "near_copies"])
def test_query_matches_reference_sql(spark, folders, tmp_path, name, tables):
    data_dir = write_edge_case_corpus(tmp_path) if tables == "odd" else folders[tables]
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(
        result, getattr(queries_sql, name.upper()), data_dir, ["documents"]
    )


def test_identifies_language_of_held_out_documents(spark, folders):
    docs = read_table(spark, folders["medium"], "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, folders["medium"])
        .join(docs, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and sum(is_correct) > 0.98 * len(is_correct)


def test_detects_held_out_toxic_documents_without_label_leakage(
    spark, folders, tmp_path
):
    docs, labels = (
        read_table(spark, folders["medium"], name) for name in ("documents", "labels")
    )
    flipped_label = when(recipe.held_out(2, of=4), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")

    scored = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    pairs = collect_sorted_rows(scored.select("toxic", "predicted"))
    assert 2 * pairs.count((1, 1)) > 0.85 * sum(map(sum, pairs))


def test_mixture_schedule_respects_domain_weights_and_epoch_limit(spark, folders):
    schedule = queries.mixture_schedule(spark, folders["medium"]).toPandas()
    shares = schedule.groupby("domain").n_tokens.sum() / schedule.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(
        recipe.build_mixture_tree()[0].weights, abs=0.05
    )
    assert (
        not schedule.duplicated(["doc_id", "epoch"]).any() and schedule.epoch.max() == 3
    )


def test_packs_all_documents_into_full_sequences(spark, folders):
    pieces = queries.packed_pieces(spark, folders["small"]).toPandas()
    by_document = pieces.groupby("doc_id")
    assert len(by_document) == read_table(spark, folders["small"], "documents").count()
    assert (by_document.length.sum() == by_document.doc_tokens.max()).all()
    assert set(pieces.groupby("sequence_id").length.sum().iloc[:-1]) == {2048}
