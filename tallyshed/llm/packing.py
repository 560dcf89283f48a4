"""Pack documents into training windows that each contain the sources in target proportions.

Each source is a token queue: its documents in seeded random order, each followed by an EOS token.
Deficit round-robin interleaves the queues into one stream, which is split into windows. Within a
window, each queue's tokens are contiguous. Every window except the last is full. Until a queue is
exhausted, each source's token count per window is on target to within two tokens, plus its share
of one token per queue.

The texts are shuffled once, range-partitioned in queue order, so a large source is spread over many
tasks. A task only needs the start offset of its range to split it into pieces.
"""

import math
import os
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyshed.llm.batches import Ragged, iter_chunks, from_binary, find_run_starts
from tallyshed.llm.columns import deterministic_rand, text_or_empty
from tallyshed.llm.round_robin import WeightedRoundRobin
from tallyshed.llm.tokens import TokenEncoder
from tallyshed.workspace import materialize

WINDOW_SIZE = 2048
# This many queues are cheap, so the largest sources each get one regardless of their share.
_MIN_QUEUES = 32
# Each chunk is matched against the entire word cache, so chunks are larger than elsewhere.
_BYTES_PER_ENCODE_CHUNK = 8 << 20

_QUEUED_SCHEMA = "doc_id bigint, source string, queue int, part int, before bigint, size bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)

Batches = Iterator[pa.RecordBatch]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    weights: Mapping[str, float] | None = None,
    *,
    other_weight: float = 0.0,
    most_queues: int | None = None,
    window: int = WINDOW_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents with a `source` column and split them into pieces of packed sequences.

    Each token belongs to exactly one piece. A piece has a `doc_id` and `source`, a `start` and
    `length` within the document's `doc_tokens`, a `sequence_id` and `offset` within that sequence,
    and token `ids` as little-endian unsigned 32-bit integers with the checksum `ids_crc32`. All
    rows are packed, including duplicates and rows with a null id. An empty text yields only the
    EOS token.

    Args:
        tokenizer_path: path to the tokenizer JSON file. It only needs to exist on the driver.
        weights: target proportion of each source. By default, every source averaging at least one
            token per window gets a queue, weighted by token count so that all finish together.
        other_weight: weight of the queue shared by all other sources, including null. Weights only
            affect ordering: a queue with weight 0 is still packed, mostly at the end.
        most_queues: maximum number of sources that get a dedicated queue, chosen by text size.
            Ignored if `weights` is given.
    """
    queue_weights = [other_weight, *(weights or {}).values()]
    if window < 1 or not all(0 <= weight < math.inf for weight in queue_weights):
        raise ValueError(
            "the window must be positive, and weights finite and not negative"
        )
    df = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    sources = (
        _find_largest_sources(df, window, most_queues)
        if weights is None
        else list(weights)
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    encode_fn = partial(_encode_batches, tokenizer=tokenizer, end_id=end_id)
    queued, runs = _enqueue(df, sources, seed, encode_fn)
    if weights is None and most_queues is None:
        # Text size only approximates token count, so rebuild the queues if a source was missed.
        if missed_sources := _find_sources_needing_queue(queued, runs, window):
            sources += missed_sources
            queued, runs = _enqueue(df, sources, seed, encode_fn)

    lengths, shifts = [0] * (len(sources) + 1), {}
    for queue, partition_id, start, size in sorted(runs):
        shifts[queue, partition_id] = lengths[queue] - start
        lengths[queue] += size
    stream = WeightedRoundRobin(lengths, lengths if weights is None else queue_weights)
    split_fn = partial(_split_batches, stream=stream, shifts=shifts, window=window)
    return queued.mapInArrow(split_fn, _PIECES_SCHEMA).withColumn(
        "ids_crc32", crc32("ids")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, window: int = WINDOW_SIZE
) -> DataFrame:
    """Assemble pieces into one row per `sequence_id`, with `n_tokens`, piece `offsets` and `ids`.

    A sequence is padded to the window size unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, concat(ids, padding).alias("ids")
    )


def _find_largest_sources(df: DataFrame, window: int, limit: int | None) -> list[str]:
    """Return the top `limit` sources by text size.

    The default limit covers at least every source with 1/`window` or more of the total text.
    """
    size = F.sum(octet_length("text") + 1).alias("size")
    sizes = materialize(df.groupBy("source").agg(size), "source-sizes")
    if limit is None:
        eligible = sizes.filter(
            col("size") * window >= sizes.agg(F.sum("size")).scalar()
        )
        limit = max(eligible.dropna().count(), _MIN_QUEUES)
    return [row.source for row in _sort_sources_by_size(sizes).limit(limit).collect()]


def _find_sources_needing_queue(
    queued: DataFrame, runs: list[Row], window: int
) -> list[str]:
    """Return the sources in the shared queue that average at least one token per window."""
    total_tokens = sum(size for *_, size in runs)
    shared_tokens = sum(size for queue, *_, size in runs if queue == 0)
    if shared_tokens * window < total_tokens:
        return []
    sizes = (
        queued.filter("queue = 0").groupBy("source").agg(F.sum("size").alias("size"))
    )
    return [
        row.source
        for row in _sort_sources_by_size(
            sizes.filter(col("size") * window >= total_tokens)
        ).collect()
    ]


def _sort_sources_by_size(sizes: DataFrame) -> DataFrame:
    return sizes.filter(isnotnull("source")).orderBy(desc("size"), "source")


def _enqueue(
    df: DataFrame,
    sources: list[str],
    seed: int,
    encode_fn: Callable[[Batches], Batches],
) -> tuple[DataFrame, list[Row]]:
    """Return the tokenized documents and each (queue, partition) run's start offset and size."""
    queued = materialize(
        _assign_queues(df, sources, seed).mapInArrow(encode_fn, _QUEUED_SCHEMA),
        "token-queues",
    )
    # Safe to collect: range partitioning yields fewer rows than partitions plus queues.
    return (
        queued,
        queued.groupBy("queue", "part").agg(F.min("before"), F.sum("size")).collect(),
    )


def _assign_queues(df: DataFrame, sources: list[str], seed: int) -> DataFrame:
    source_index = array_position(lit(sources).cast("array<string>"), col("source"))
    keyed = df.withColumns(
        {
            "queue": zeroifnull(source_index).cast("int"),
            "turn": deterministic_rand(seed, "doc_id", "source", "text"),
            # Salt the sort key so that heavily duplicated rows can span several range partitions.
            "origin": spark_partition_id(),
        }
    )
    ordered = keyed.orderBy("queue", "turn", "origin")
    return ordered.select(
        "doc_id", "source", "queue", spark_partition_id().alias("part"), "text"
    )


def _encode_batches(batches: Batches, tokenizer: Broadcast, end_id: int) -> Batches:
    # Each task has one core, so tokenizer threads would only contend with each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TokenEncoder(tokenizer.value["definition"])
    encoder = tokenizer.value["encoder"]
    token_offset = 0
    dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _BYTES_PER_ENCODE_CHUNK):
            encoded = encoder.encode(batch["text"][chunk])
            with_eos = np.insert(
                encoded.values.astype(dtype), encoded.bounds[1:], end_id
            )
            ids = Ragged(with_eos, encoded.bounds + np.arange(len(encoded) + 1))
            yield (
                batch[chunk]
                .drop_columns(["text"])
                .append_column("before", pa.array(token_offset + ids.bounds[:-1]))
                .append_column("size", pa.array(ids.lengths))
                .append_column("ids", ids.to_binary())
            )
            token_offset += len(with_eos)


def _split_batches(
    batches: Batches, stream: WeightedRoundRobin, shifts: Mapping, window: int
) -> Batches:
    for batch in batches:
        queues, partitions, offsets, sizes = (
            batch[name].to_numpy() for name in ("queue", "part", "before", "size")
        )
        # A run is a contiguous range of tokens from one queue.
        bounds = [
            *find_run_starts(
                queues, partitions, offsets + sizes - np.cumsum(sizes)
            ).tolist(),
            len(batch),
        ]
        for start, end in zip(bounds, bounds[1:]):
            run = batch[start:end]
            shift = shifts[queues[start], partitions[start]]
            for chunk in iter_chunks(run["ids"]):
                yield _split_run(run[chunk], shift, stream, window)


def _split_run(
    run: pa.RecordBatch, shift: int, stream: WeightedRoundRobin, window: int
) -> pa.RecordBatch:
    """Split a run into pieces at document and window boundaries."""
    first_row = run[:1].to_pylist()[0]
    queue = first_row["queue"]
    ids = from_binary(run["ids"], f"<u{len(first_row['ids']) // first_row['size']}")
    doc_bounds = ids.bounds + first_row["before"] + shift
    start = int(doc_bounds[0])
    end = int(doc_bounds[-1])
    first, last = (
        stream.place_of(queue, token) // window for token in (start, end - 1)
    )
    window_ids, queue_starts, window_offsets = _get_queue_windows(
        queue, range(first, last + 1), stream, window
    )

    piece_bounds = np.union1d(doc_bounds, queue_starts[1:])
    doc_idx = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    window_idx = np.searchsorted(queue_starts, piece_bounds[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].take(doc_idx),
            "source": run["source"].take(doc_idx),
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": ids.lengths[doc_idx],
            "sequence_id": window_ids[window_idx],
            "offset": window_offsets[window_idx]
            + piece_bounds[:-1]
            - queue_starts[window_idx],
            "ids": Ragged(ids.values.astype("<u4"), piece_bounds - start).to_binary(),
        }
    )


def _get_queue_windows(
    queue: int, window_range: range, stream: WeightedRoundRobin, window: int
) -> np.ndarray:
    """Find the windows in `window_range` that contain tokens from `queue`.

    Returns three rows: the window ids, the number of the queue's tokens before each window, and
    the offset of the queue's tokens within each window.
    """
    chunks = []
    step = max(1, (1 << 17) // len(stream.lengths))
    for start in window_range[::step]:
        window_ids = np.arange(start, min(start + step, window_range.stop) + 1)
        served = stream.served(window_ids * window)
        counts = np.diff(served, axis=0)
        rows = np.stack(
            [window_ids[:-1], served[:-1, queue], counts[:, :queue].sum(axis=1)]
        )
        chunks.append(rows[:, counts[:, queue] > 0])
    return np.concatenate(chunks, axis=1)
