"""Exact search for strings within edit distance 1, using equi-joins and no pairwise comparison.

Two strings are one edit apart if they are equal once the edited position is removed. Generating a
deletion at every code point is quadratic in string length, so the search has two phases. First,
each candidate is split into segments of about sqrt(length) code points, and a segment is kept only
if some query has the same context (prefix and suffix). Then deletion signatures are generated at
every code point of the remaining segments. Strings that share a signature are guaranteed to match,
so only the lowest candidate id is kept per signature.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    greatest,
    least,
    left,
    lit,
    md5,
    overlay,
    sequence,
    sqrt,
    substr,
    unhex,
    when,
)

from tallyshed.operators.skew import lookup_join
from tallyshed.workspace import run_concurrently, materialize

_UNSPLIT = -1


def nearest_by_one_edit(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return each query's lowest `candidate_id` within one insertion, deletion or substitution.

    The input schemas are (query_id, text) and (candidate_id, text), with no nulls. Unmatched
    queries are dropped.
    """
    query_segments, candidate_segments = run_concurrently(
        queries_df.sparkSession,
        [
            lambda: materialize(
                _split_into_segments(queries_df, surpluses=[-1, 0, 1]), "query-pieces"
            ),
            lambda: materialize(
                _split_into_segments(candidates_df, surpluses=[0]), "candidate-pieces"
            ),
        ],
    )
    context_dfs = [
        df.select("context").distinct() for df in (query_segments, candidate_segments)
    ]
    shared_contexts = materialize(
        context_dfs[0].join(context_dfs[1], "context"), "shared-contexts"
    )
    query_segments = lookup_join(
        query_segments, shared_contexts, ["context"], spread_by="query_id"
    )
    candidate_segments = lookup_join(
        candidate_segments, shared_contexts, ["context"], spread_by="candidate_id"
    )

    segment = col("piece")
    edit_pos = col("cut")
    length_diff = col("surplus")
    deletion_variant = when(edit_pos == _UNSPLIT, segment).otherwise(
        overlay(segment, lit(""), edit_pos + 1, 1)
    )
    candidate_signatures = (
        candidate_segments.withColumn(
            "cut", explode(sequence(lit(_UNSPLIT), F.length(segment) - 1))
        )
        .groupBy("context", "cut", deletion_variant.alias("rest"))
        .agg(F.min("candidate_id").alias("candidate_id"))
    )
    # A shorter query segment matches a candidate segment with one deletion. A longer one matches
    # the full candidate segment after a deletion of its own.
    edit_positions = sequence(
        lit(_UNSPLIT), F.length(segment) - when(length_diff < 0, 0).otherwise(1)
    )
    query_signatures = query_segments.withColumn("cut", explode(edit_positions)).select(
        "query_id",
        "context",
        when(length_diff > 0, _UNSPLIT).otherwise(edit_pos).alias("cut"),
        when(length_diff < 0, segment).otherwise(deletion_variant).alias("rest"),
    )
    # Force a sort-merge join: size estimates ignore exploded rows, so broadcasting is unsafe.
    matches_df = query_signatures.join(
        candidate_signatures.hint("merge"), ["context", "cut", "rest"]
    )
    return matches_df.groupBy("query_id").agg(
        F.min("candidate_id").alias("candidate_id")
    )


def _split_into_segments(df: DataFrame, surpluses: list[int]) -> DataFrame:
    """Split each string into segments aligned with a candidate `surplus` code points shorter."""
    text, size, width, start = map(col, ("text", "size", "width", "start"))
    length = least(width, size - start) + col("surplus")
    context = concat_ws(
        ":", size, start, left(text, start), substr(text, start + length + 1)
    )
    return (
        df.withColumn("surplus", explode(lit(surpluses)))
        .withColumn("size", F.length(text) - col("surplus"))
        .filter(size >= 0)
        .withColumn("width", sqrt(size).cast("int") + 1)
        .withColumn(
            "start", explode(sequence(lit(0), greatest(size - 1, lit(0)), width))
        )
        .select(
            *df.drop("text").columns,
            "surplus",
            unhex(md5(context)).alias("context"),
            substr(text, start + 1, length).alias("piece"),
        )
    )
