"""Build shingle sets and prune them to the shingles shared with other documents.

Most shingles occur in only one text. They add to a set's size but never to an intersection, so a
set is fully described by its size and its *shared* shingles, and a set with too few of them cannot
reach the similarity threshold. Finding them requires a corpus-wide frequency count:

1. Documents are hash-partitioned into shards (`lot`) of a few megabytes. Each shard sends every
   distinct shingle once, with its local count, to the bucket that owns the hash. This
   pre-aggregation prevents hot keys.
2. Each bucket sums the counts and responds to each shard with one byte per shingle, in request
   order.
3. Each shard rehashes its texts, which is cheaper than storing the hashes, and reads the responses.

Only 32 bits of each hash are sent to its bucket. A collision overestimates a shingle's frequency,
which costs time but does not affect results, because sets are compared by their 64-bit hashes.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tallyshed.llm.batches import (
    Ragged,
    lengths_to_offsets,
    from_binary,
    mix_hash,
    concat_ranges,
    find_run_starts,
    split_words,
)
from tallyshed.llm.columns import text_or_empty
from tallyshed.operators.skew import find_hot_keys
from tallyshed.workspace import materialize, get_shuffle_task_count

# Target bytes of input text per shard and per bucket.
BYTES_PER_SHARD = 3 << 20
BYTES_PER_BUCKET = 6 << 20

_PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, n_shared bigint, own_set binary, kind binary,"
    " shared array<bigint>"
)


def profile_shingles(
    docs: DataFrame, ngram_size: int, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document shingle profiles and the candidate sets for the similarity join.

    A profile has the distinct shingle count `size`, the set digest `own_set`, and a row id `place`
    that distinguishes duplicates. Documents with the same `kind` have the same size and the same
    `n_shared` shared shingles, so they match the same other documents. If a `kind` can reach
    `threshold_pct` similarity with another, some of its documents have a `set_id`. Otherwise it
    represents a single set, and all of its shingles count as shared.

    A candidate set has a `set_id`, a `size` and its `shared` shingles, rarest first.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    row_id = monotonically_increasing_id()
    index = texts.withColumns({"bytes": octet_length("text"), "place": row_id}).drop(
        "text"
    )
    index = materialize(index, "text-index")
    # Duplicates land in the same shard and count once. Deduplicate hot keys first to avoid skew.
    is_hot = xxhash64("text_hash").isin(list(find_hot_keys(index, ["text_hash"])))
    hot_texts = texts.filter(is_hot).withColumn("doc_id", lit(None)).distinct()
    total_bytes = index.agg(F.sum("bytes")).first()[0] or 0
    profiles = _compute_profiles(
        texts.filter(~is_hot).union(hot_texts), total_bytes, ngram_size, threshold_pct
    )
    with_row_id = profiles.withColumn("place", row_id)
    set_id = when(isnotnull("shared"), col("place"))
    staged = materialize(with_row_id.withColumn("set_id", set_id), "profiles")

    hot_profiles = broadcast(staged.filter(is_hot).drop("doc_id", "place", "shared"))
    hot_docs = index.drop("bytes").join(hot_profiles, "text_hash")
    return (
        staged.filter(~is_hot).drop("shared").unionByName(hot_docs),
        staged.filter(isnotnull("set_id")).select("set_id", "size", "shared"),
    )


def _compute_profiles(
    texts: DataFrame, total_bytes: int, ngram_size: int, threshold_pct: int
) -> DataFrame:
    num_tasks = get_shuffle_task_count(texts.sparkSession)
    num_shards, num_buckets = (
        max(num_tasks, math.ceil(total_bytes / target))
        for target in (BYTES_PER_SHARD, BYTES_PER_BUCKET)
    )
    shard_id = pmod("text_hash", lit(num_shards)).cast("int")
    by_shard = (
        texts.withColumn("lot", shard_id)
        .repartitionById(num_tasks, "lot")
        .groupBy("lot")
    )
    responses = (
        by_shard.applyInArrow(
            lambda shard: _build_count_requests(shard, ngram_size, num_buckets),
            "asker int, bucket int, residues binary, counts binary",
        )
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_count_responses, "asker int, bucket int, levels binary")
    )
    # Keep both passes in one query plan so that they reuse the same shuffle of the texts.
    cogrouped = by_shard.cogroup(
        responses.repartitionById(num_tasks, "asker").groupBy("asker")
    )
    return cogrouped.applyInArrow(
        lambda shard, counts: _build_shard_profiles(
            shard, counts, ngram_size, threshold_pct
        ),
        _PROFILE_SCHEMA,
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than `ngram_size` yields a single shingle.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad between texts so that a short text's shingle does not extend into the next text.
    text_starts = words.bounds[:-1] + ngram_size * np.arange(len(words))
    padded = np.zeros(len(words.values) + ngram_size * len(words), np.uint64)
    padded[concat_ranges(text_starts, words.lengths)] = word_hashes[words.values]
    counts = np.maximum(words.lengths - ngram_size + 1, words.lengths > 0)
    shingle_starts = concat_ranges(text_starts, counts)
    shingle_hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(ngram_size):
        shingle_hashes = mix_hash(shingle_hashes, padded[offset:][shingle_starts])

    shingles = Ragged(shingle_hashes, lengths_to_offsets(counts))
    for text_idx in range(len(shingles)):
        shingles[text_idx].sort()
    distinct_mask = np.zeros(len(shingle_hashes), bool)
    distinct_mask[find_run_starts(shingle_hashes, shingles.owners)] = True
    return shingles.where(distinct_mask)


def _build_shard_shingle_sets(
    shard: pa.Table, ngram_size: int
) -> tuple[Ragged, np.ndarray]:
    """Return the shingle sets of a shard's distinct texts and each row's index into those sets."""
    texts = shard["text"].combine_chunks().dictionary_encode()
    return shingle_sets(texts.dictionary, ngram_size), texts.indices.to_numpy()


def _build_count_requests(shard: pa.Table, ngram_size: int, buckets: int) -> pa.Table:
    hashes, counts = np.unique(
        _build_shard_shingle_sets(shard, ngram_size)[0].values, return_counts=True
    )
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int32)
    starts = find_run_starts(bucket_ids)
    bounds = np.append(starts, len(hashes))
    return pa.table(
        {
            "asker": pa.repeat(shard["lot"][0], len(starts)),
            "bucket": bucket_ids[starts],
            "residues": Ragged(hashes.astype("<u4"), bounds).to_binary(),
            "counts": Ragged(np.minimum(counts, 255).astype("u1"), bounds).to_binary(),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Sum each shingle's counts and quantize on a log scale. Only a count of 1 maps to level 0."""
    residues = from_binary(questions["residues"], "<u4")
    order = np.argsort(residues.values)
    starts = find_run_starts(residues.values[order])
    counts = from_binary(questions["counts"], "u1").values[order]
    totals = np.add.reduceat(counts, starts, dtype=np.float32)
    levels = np.empty(len(order), "u1")
    levels[order] = np.repeat(
        np.uint8(6 * np.log2(totals)), np.diff(starts, append=len(order))
    )
    responses = Ragged(levels, residues.bounds).to_binary()
    return questions.select(["asker", "bucket"]).append_column("levels", responses)


def _build_shard_profiles(
    shard: pa.Table, responses: pa.Table, ngram_size: int, threshold_pct: int
) -> pa.Table:
    sets, set_indices = _build_shard_shingle_sets(shard, ngram_size)
    levels = from_binary(responses.sort_by("bucket")["levels"], "u1").values
    levels = Ragged(levels[np.unique(sets.values, return_inverse=True)[1]], sets.bounds)

    set_digests = []
    shared_digests = []
    n_shared = []
    shared_lists = [None] * len(shard)
    for set_idx, row_idx in enumerate(np.unique(set_indices, return_index=True)[1]):
        shingles = sets[set_idx]
        set_levels = levels[set_idx]
        shared = shingles[set_levels > 0]
        if len(shingles) and 100 * len(shared) >= threshold_pct * len(shingles):
            shared_lists[row_idx] = shared[
                np.argsort(set_levels[set_levels > 0], kind="stable")
            ].view(np.int64)
        else:
            shared = shingles
        set_digests.append(xxhash.xxh3_128_digest(shingles))
        shared_digests.append(xxhash.xxh3_128_digest(shared, seed=len(shingles)))
        n_shared.append(len(shared))
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "size": sets.lengths[set_indices],
            "n_shared": pa.array(n_shared, pa.int64()).take(set_indices),
            "own_set": pa.array(set_digests, pa.binary()).take(set_indices),
            "kind": pa.array(shared_digests, pa.binary()).take(set_indices),
            "shared": pa.array(shared_lists, pa.list_(pa.int64())),
        }
    )
