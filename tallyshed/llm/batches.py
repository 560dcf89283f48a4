"""Utilities for processing batches of texts as flat arrays within a task.

Words are dictionary-encoded, so per-word values are computed once for each distinct word in a
batch and then mapped back to its occurrences by indexing.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_CHUNK = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        lengths = pc.list_value_length(list_array).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_binary(self) -> pa.Array:
        """Serialize each row as the raw bytes of its values."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: str) -> Ragged:
    """Deserialize rows written by `Ragged.to_binary`, reading their values as `dtype`."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return Ragged(
        values,
        lengths_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = BYTES_PER_CHUNK) -> Iterator[slice]:
    """Split a batch into slices of at most `chunk_bytes`, not counting each slice's last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*find_run_starts(starts // chunk_bytes).tolist(), len(texts)]
    yield from map(slice, boundaries, boundaries[1:])
    # Workers are reused across tasks and would otherwise hold Arrow's peak allocation while idle.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize on ASCII whitespace and return the vocabulary and each text's token ids."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_ids = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )
    return encoded.dictionary, token_ids.where(
        token_ids.values != encoded.dictionary.index("").as_py()
    )


def mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix the next value of a sequence into a 64-bit hash state."""
    state = (state ^ value) * np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> np.uint64(32)
    return state
