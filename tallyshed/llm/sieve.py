"""Prefilter with a bounded-size Bloom filter so that most rows avoid a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, pmod

from tallyshed.workspace import materialize

# Maximum Bloom filter size, in rows of two longs. The false positive rate is 1% at 4 million keys.
BITMAP_WORDS = 1 << 20


def flag_candidate_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, num_words: int = BITMAP_WORDS
) -> DataFrame:
    """Add a `suspect` flag for rows whose 64-bit hash `key` may be in the single-column `keys_df`.

    There are no false negatives, and null keys are never flagged. The false positive rate rises as
    the filter fills, so callers must verify flagged rows with an exact check.
    """

    def word_index(hash_col: str) -> Column:
        return pmod(hash_col, lit(num_words))

    def bit_mask(hash_col: str) -> Column:
        bits = (
            expr(f"shiftleft(1L, int(({hash_col} >> {shift}) & 63))")
            for shift in (40, 46, 52)
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    by_word = keys_df.toDF("_key").groupBy(word_index("_key").alias("_word"))
    bloom_filter = materialize(
        by_word.agg(bit_or(bit_mask("_key")).alias("_bits")), "sieve"
    )
    might_contain = col("_bits").bitwiseAND(bit_mask("_key")) == bit_mask("_key")
    return (
        df.withColumn("_key", key)
        .join(broadcast(bloom_filter), word_index("_key") == col("_word"), "left")
        .withColumn("suspect", coalesce(might_contain, lit(False)))
        .drop("_key", "_word", "_bits")
    )
