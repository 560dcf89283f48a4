"""Fuzzy matching and spelling variant detection for names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, md5, struct, unhex

from tallyshed.functions.text import fold
from tallyshed.operators.near_match import nearest_by_one_edit
from tallyshed.operators.numbering import with_row_ids
from tallyshed.operators.skew import lookup_join
from tallyshed.workspace import run_concurrently, materialize


def suggest_spellings(
    unmatched_df: DataFrame, reference_df: DataFrame, name_col: str, output_col: str
) -> DataFrame:
    """Add the closest reference name and its edit distance, `edits`, to each unmatched name.

    Both inputs have one row per non-null `name_col`. Names are compared after normalising with
    `fold`. `edits` is 0 for a normalised match, 1 for a single-character typo and null otherwise.
    Ties go to the first name in code point order.
    """
    normalised_name = fold(col(name_col)).alias("text")
    canonical_df = (
        reference_df.select(normalised_name, name_col)
        .groupBy("text")
        .agg(F.min(name_col).alias(output_col))
    )
    normalised_df = unmatched_df.select("*", normalised_name).withColumn(
        "query_id", unhex(md5("text"))
    )
    # Names can be long, so the search uses surrogate ids assigned in name order.
    dictionary_df, staged_df = run_concurrently(
        reference_df.sparkSession,
        [
            lambda: with_row_ids(canonical_df, "candidate_id", [output_col]),
            lambda: materialize(normalised_df, "strays"),
        ],
    )

    queries_df = staged_df.select("query_id", "text").distinct()
    candidates_df = dictionary_df.select("candidate_id", "text")
    exact_df = queries_df.join(candidates_df, "text").select(
        "query_id", "candidate_id", lit(0)
    )
    fuzzy_df = nearest_by_one_edit(
        queries_df.join(candidates_df, "text", "left_anti"), candidates_df
    )
    matches_df = fuzzy_df.withColumn("edits", lit(1).cast("bigint")).union(exact_df)
    suggestions_df = matches_df.join(dictionary_df.drop("text"), "candidate_id")
    return staged_df.join(suggestions_df, "query_id", "left").select(
        *unmatched_df.columns, output_col, "edits"
    )


def find_spelling_variants(df: DataFrame, name_col: str) -> DataFrame:
    """Find names that normalise to the same text as a more frequent name, their `usual_spelling`.

    Frequency ties go to the first spelling in code point order.
    """
    counts_df = (
        df.filter(isnotnull(name_col))
        .groupBy(name_col)
        .agg(count("*").alias("row_count"))
    )
    spellings_df = materialize(
        counts_df.withColumn("text", fold(col(name_col))), "spellings"
    )
    most_frequent = F.min(struct(-col("row_count"), name_col))[name_col].alias(
        "usual_spelling"
    )
    canonical_df = spellings_df.groupBy("text").agg(
        most_frequent, count("*").alias("rivals")
    )
    joined_df = lookup_join(
        spellings_df, canonical_df.filter("rivals > 1"), ["text"], spread_by=name_col
    )
    variants_df = joined_df.filter(col(name_col) != col("usual_spelling"))
    return variants_df.select(name_col, "row_count", "usual_spelling")
