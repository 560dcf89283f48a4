"""Order MinHash: signatures whose similarity decreases as edit distance increases.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Each k-mer is tagged with its occurrence number, which makes signatures sensitive to
repetition. Each signature slot selects the lowest-ranked tagged k-mers under its own permutation
and hashes them in text order, which also makes signatures sensitive to reordering.

The permutations are rotations of a single hash function, so one sort serves all slots: the tagged
k-mers are placed on a hash ring, and each slot reads consecutive entries from its own offset.

Implemented entirely with column expressions, so it needs no Python UDF and no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyshed.llm.columns import let, lower_ascii, words

# Pack the hash and position into one long, because arrays of longs sort much faster than structs.
_POSITION_BITS = 30
_HASH_BITS = 63 - _POSITION_BITS

_UNIT_SPLITTERS = {"words": words, "characters": lambda text: split(text, "")}


def order_minhash(
    text: Column,
    k: int = 5,
    chosen: int = 2,
    slots: int = 64,
    unit: str = "words",
    seed: int = 0,
) -> Column:
    """Compute the Order MinHash signature of a text as an array of `slots` integers.

    ASCII letters are lowercased. A text with fewer than k units, including an empty or null text,
    yields one k-mer. If there are fewer k-mers than `chosen`, some are selected more than once.

    Args:
        k: number of units per k-mer.
        chosen: number of k-mers per slot. With 1, order is ignored and this is a weighted MinHash.
        unit: `words`, or `characters` for scripts without spaces.
    """
    if min(k, chosen, slots) < 1 or unit not in _UNIT_SPLITTERS:
        raise ValueError(
            f"k, chosen and slots must be positive and unit one of {list(_UNIT_SPLITTERS)}"
        )
    units = _UNIT_SPLITTERS[unit](lower_ascii(coalesce(text, lit(""))))
    hashes = transform(units, lambda token: xxhash64(token))

    def build_signature(kmers: Column) -> Column:
        def hash_slot(ring: Column, slot_id: Column) -> Column:
            offset = shiftleft(
                slot_id.cast("bigint") * (2**_HASH_BITS // slots), _POSITION_BITS
            )
            indices = let(
                _count_below(ring, offset),
                lambda start: sequence(start, start + chosen - 1),
            )
            positions = transform(
                indices, lambda index: _unpack_position(ring[index % size(ring)])
            )
            return F.hash(
                transform(sort_array(positions), lambda position: kmers[position])
            )

        slot_ids = sequence(lit(0), lit(slots - 1))
        return let(
            _build_hash_ring(kmers, seed),
            lambda ring: transform(slot_ids, lambda i: hash_slot(ring, i)),
        )

    return let(let(hashes, lambda hashed: _hash_kmers(hashed, k)), build_signature)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, 0 for unrelated ones."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return array_size(array_remove(matches, False)) / array_size(left)


def to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    digits = transform(
        signature, lambda slot: F.right(lpad(F.hex(slot), 16, "0"), lit(8))
    )
    return lower(array_join(digits, ""))


def _hash_kmers(hashes: Column, k: int) -> Column:
    num_kmers = greatest(size(hashes) - k + 1, lit(1))
    padded = concat(hashes, array_repeat(lit(0).cast("bigint"), k))
    shifted = [F.slice(padded, start, num_kmers) for start in range(1, k + 1)]
    return transform(arrays_zip(*shifted), lambda kmer: xxhash64(kmer))


def _build_hash_ring(kmers: Column, seed: int) -> Column:
    """Return packed (hash, position) entries, sorted by the hash of (k-mer, occurrence number)."""

    def rehash_entry(entry: Column, occurrence: Column) -> Column:
        return _pack_entry(
            xxhash64(lit(seed), _unpack_hash(entry), occurrence),
            _unpack_position(entry),
        )

    sorted_entries = sort_array(transform(kmers, _pack_entry))
    return sort_array(
        let(
            sorted_entries,
            lambda entries: zip_with(
                entries, _occurrence_numbers(entries), rehash_entry
            ),
        )
    )


def _occurrence_numbers(entries: Column) -> Column:
    """For each entry of a sorted array, count the preceding entries with the same hash."""

    def count_preceding(entry: Column, index: Column) -> Column:
        run_start = _count_below(
            entries, shiftleft(_unpack_hash(entry), _POSITION_BITS)
        )
        return when(
            _unpack_hash(get(entries, index - 1)) == _unpack_hash(entry),
            index - run_start,
        ).otherwise(0)

    return transform(entries, count_preceding)


def _count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements less than `bound` in a sorted, non-empty array using binary search."""

    def advance(count: Column, power: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), power)
        return when(get(sorted_values, candidate - 1) < bound, candidate).otherwise(
            count
        )

    max_power = ceil(log2(size(sorted_values))).cast("int")
    return aggregate(sequence(max_power, lit(0), lit(-1)), lit(0), advance)


def _pack_entry(hashed: Column, position: Column) -> Column:
    return (
        shiftleft(shiftrightunsigned(hashed, 64 - _HASH_BITS), _POSITION_BITS)
        + position
    )


def _unpack_hash(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
