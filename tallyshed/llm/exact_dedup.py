"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by prefix hash, and only those that match another text on both are
normalized and hashed in full. The first two steps shuffle only counts and pass their candidate
groups to the next scan as a prefilter, so texts that they rule out are never shuffled.

Two texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
The row with the largest `doc_id` in each group is kept. Null ids rank last, and if several rows
share the largest id, exactly one is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyshed.llm.columns import lower_ascii, pack_row, text_or_empty, unpack_row
from tallyshed.llm.sieve import BITMAP_WORDS, flag_candidate_keys
from tallyshed.operators.skew import lookup_join
from tallyshed.workspace import materialize

PREFIX_CHARS = 256


def mark_exact_duplicates(
    docs_df: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Annotate every row with its group's `keep_id` and `group_size`, and a `kept` flag.

    Repeated rows each count towards `group_size`. `prefix_chars` and `bitmap_words` affect how many
    texts are hashed in full, but never the result.
    """
    return unpack_row(
        _resolve_duplicate_groups(docs_df, prefix_chars, bitmap_words),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Deduplicate by text, returning one unmodified row per group."""
    return unpack_row(
        _resolve_duplicate_groups(docs_df, prefix_chars, bitmap_words).filter("kept")
    )


def flag_duplicate_candidates(
    docs_df: DataFrame, prefix_chars: int, bitmap_words: int
) -> DataFrame:
    """Return each packed `row`, flagging possible duplicates by length and prefix as `suspect`."""
    length = octet_length("text")
    prefix = lower_ascii(substring("text", 1, prefix_chars))
    flagged_df = pack_row(
        docs_df, "doc_id", text_or_empty().alias("text"), lit(True).alias("suspect")
    )
    for group_key in (xxhash64(length), xxhash64(length, prefix)):
        counts_df = (
            flagged_df.filter("suspect").groupBy(group_key.alias("group")).count()
        )
        duplicate_keys_df = counts_df.filter(col("count") > 1).select("group")
        flagged_df = flag_candidate_keys(
            flagged_df, when(col("suspect"), group_key), duplicate_keys_df, bitmap_words
        )
    return flagged_df


def _resolve_duplicate_groups(
    docs_df: DataFrame, prefix_chars: int, bitmap_words: int
) -> DataFrame:
    flagged_df = flag_duplicate_candidates(docs_df, prefix_chars, bitmap_words)
    unique_df = flagged_df.filter(~col("suspect")).select(
        "row",
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
    )
    hashed_df = flagged_df.filter("suspect").select(
        "row",
        unhex(sha2(lower_ascii(col("text")), 256)).alias("digest"),
        struct("doc_id", monotonically_increasing_id().alias("place")).alias("claim"),
    )
    candidates_df = materialize(hashed_df, "suspects")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("claim").alias("best"), count("*").alias("n")
    )
    joined_df = lookup_join(candidates_df, groups_df, ["digest"], spread_by="claim")
    return unique_df.union(
        joined_df.select("row", "best.doc_id", "n", col("claim") == col("best"))
    )
