"""Deduplicate lines across documents by sorting their hashes.

Texts are split on line feeds; a null or empty text has one empty line. A line's key is the line
ASCII-lowercased and trimmed of ASCII whitespace. Among documents containing a key, the one with the
smallest `doc_id` keeps all its lines with that key, and they are removed from the rest. Rows that
share an id count as one document, as do all rows with a null id, which sort last.

Finding duplicate lines and removing them are separate steps. The first shuffles only 128-bit hashes
and positions, and its result is small enough to store alongside the corpus without rewriting it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    flatten,
    get,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshed.llm.columns import (
    ASCII_WHITESPACE,
    let,
    lower_ascii,
    pack_row,
    text_or_empty,
    unpack_row,
)
from tallyshed.operators.projection import with_pushdown_barrier
from tallyshed.operators.skew import SPLITS_PER_TASK, find_hot_keys
from tallyshed.workspace import materialize, get_shuffle_task_count

MIN_KEY_LENGTH = 10

_LINE_KEY_COLUMNS = ["key_high", "key_low"]
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    docs_df: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return (doc_id, text_hash, n_dropped, keep) for each document with lines to drop.

    `keep` is a compressed bitmap: a sorted list of (word, bits), in which bit b of word w is set if
    line 64 * w + b is kept. Words with all bits set are omitted. Lines whose keys have fewer than
    `min_key_length` code points are always kept. `text_hash` distinguishes texts that share an id.
    """
    duplicates_df = _find_duplicate_lines(
        materialize(_hash_lines(docs_df, min_key_length), "line-hashes")
    )
    bitmap_words_df = duplicates_df.groupBy(
        *_DOCUMENT_KEY_COLUMNS, shiftright("position", 6).alias("word")
    ).agg(bitwise_not(bit_or(expr("shiftleft(1L, position & 63)"))).alias("bits"))
    return bitmap_words_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sum(64 - bit_count("bits")).alias("n_dropped"),
        sort_array(collect_list(struct("word", "bits"))).alias("keep"),
    )


def apply_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Remove dropped lines from each `text`, adding `n_lines` (before removal) and `n_dropped`."""
    packed_df = pack_row(docs_df, "doc_id", text_or_empty().alias("text"))
    lookup_df = bitmaps_df.withColumnRenamed("doc_id", "owner")
    join_conditions = [
        col("doc_id").eqNullSafe(col("owner")),
        xxhash64("text") == col("text_hash"),
    ]
    joined_df = packed_df.join(lookup_df, join_conditions, "left").withColumn(
        "lines", split("text", "\n")
    )
    output_cols = {
        "text": coalesce(
            array_join(_filter_lines_by_bitmap(col("lines"), col("keep")), "\n"), "text"
        ),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": zeroifnull("n_dropped"),
    }
    return unpack_row(joined_df.withColumns(output_cols), *output_cols)


def _hash_lines(docs_df: DataFrame, min_key_length: int) -> DataFrame:
    text = text_or_empty()
    texts_df = docs_df.select(
        "doc_id", xxhash64(text).alias("text_hash"), text.alias("text")
    )
    lines_df = texts_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        posexplode(split("text", "\n")).alias("position", "line")
    )
    keyed_df = with_pushdown_barrier(
        lines_df, "key", btrim(lower_ascii(col("line")), lit(ASCII_WHITESPACE))
    )
    hash_cols = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_KEY_COLUMNS)
    ]
    return keyed_df.filter(length("key") >= min_key_length).select(
        *hash_cols, *_DOCUMENT_KEY_COLUMNS, "position"
    )


def _find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines whose key first occurs in another document.

    Lines are range-partitioned by key, and each task streams through its keys in document and
    position order. A key too frequent for one task is salted across adjacent partitions, and its
    first document is precomputed. `find_hot_keys` bounds the number of these hot keys.
    """
    hot_lines_df = lines_df.filter(
        xxhash64(*_LINE_KEY_COLUMNS).isin(
            list(find_hot_keys(lines_df, _LINE_KEY_COLUMNS))
        )
    )
    hot_keys_df = hot_lines_df.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), lit(True).alias("hot")
    )
    num_salts = SPLITS_PER_TASK * get_shuffle_task_count(lines_df.sparkSession)
    salt = when(
        col("hot"), pmod(F.hash(*_DOCUMENT_KEY_COLUMNS, "position"), lit(num_salts))
    )
    running_window = (
        Window.partitionBy(*_LINE_KEY_COLUMNS, "slice")
        .orderBy(asc_nulls_last("doc_id"), "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lines_df.join(broadcast(hot_keys_df), _LINE_KEY_COLUMNS, "left")
        .withColumn("slice", salt)
        .repartitionByRange(*_LINE_KEY_COLUMNS, "slice")
        .withColumn(
            "first_id", coalesce("first_id", first("doc_id").over(running_window))
        )
        .filter(~col("doc_id").eqNullSafe(col("first_id")))
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Return the lines whose bits are set, in linear time, or null if the bitmap is null."""

    def fill_gap(entry: Column, index: Column) -> Column:
        prev_word = coalesce(get(bitmap, index - 1)["word"], lit(-1))
        padding = array_repeat(
            lit(_KEEP_ALL_MASK).cast("bigint"), entry["word"] - prev_word - 1
        )
        return concat(padding, array(entry["bits"]))

    def is_bit_set(dense: Column, position: Column) -> Column:
        bits = coalesce(get(dense, shiftright(position, 6)), lit(_KEEP_ALL_MASK))
        return bit_get(bits, position % 64) == 1

    dense_bitmap = flatten(transform(bitmap, fill_gap))
    filtered_lines = let(
        dense_bitmap,
        lambda dense: F.filter(lines, lambda _, position: is_bit_set(dense, position)),
    )
    return when(bitmap.isNotNull(), filtered_lines)
