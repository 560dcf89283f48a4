"""Deterministic train/holdout splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_BUCKETS = 256
AIM, LIMIT = 0.2, 0.3


def with_holdout(
    df: DataFrame, is_labelled: Column, split_keys: Sequence[Column | str]
) -> DataFrame:
    """Add a `held_out` flag that is true for about 20% of labelled rows, and at most 30%.

    Rows with equal `split_keys` stay in the same split. Rows are hashed into buckets, which are
    selected by actual row count, so one large group of duplicates cannot dominate the holdout set.
    """
    bucket = pmod(xxhash64(*split_keys), lit(_NUM_BUCKETS))
    bucket_sizes = sorted(df.filter(is_labelled).groupBy(bucket).count().collect())
    labelled_count = sum(size for _, size in bucket_sizes)
    holdout_buckets, holdout_count = [], 0
    for bucket_id, size in bucket_sizes:
        if (
            holdout_count < AIM * labelled_count
            and holdout_count + size <= LIMIT * labelled_count
        ):
            holdout_buckets.append(bucket_id)
            holdout_count += size
    return df.withColumn(
        "held_out", (is_labelled & bucket.isin(holdout_buckets)).eqNullSafe(True)
    )
