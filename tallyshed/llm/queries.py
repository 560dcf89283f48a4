"""Queries that run the operators on full tables in a data directory, using `recipe` settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from tallyshed.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    recipe,
    toxicity,
)
from tallyshed.llm.columns import lower_ascii, text_or_empty
from tallyshed.llm.tables import read_table


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and normalized text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    return exact_dedup.mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per sampled document and epoch for a corpus-sized mixture of up to 4 epochs."""
    mixture = mixing.build_mixture(
        read_table(spark, data_dir, "documents"), recipe.build_mixture_tree()
    )
    domain = col("path")[0].alias("domain")
    return mixture.schedule().select(
        "doc_id", domain, "lang", "source", "epoch", "n_tokens"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training windows."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, recipe.get_tokenizer_path(tokenizer_dir), recipe.EOS_TOKEN_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 5-gram Jaccard similarity >= 0.8."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans.

    A third of the documents are held out from training.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", recipe.held_out(1, of=3)
    )
    predictions = language_id.fit(docs.filter(~col("held_out"))).label(docs)
    n_spans = size("spans").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = recipe.held_out(2, of=4)
    scored = toxicity.fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
