"""Vectorised helpers for processing a block of documents within a task: tokenisation, hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20
# Each row counts as at least this many bytes, which keeps a block under 2**16 rows.
_ROW_BYTES = 128
_VECTORISED_WORD_BYTES = 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Variable-length numeric lists stored in a flat array; list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(lists).to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build the integer range ``[start, start + length)`` for each start and length."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def places_by_code(cls, codes: np.ndarray) -> "Ragged":
        """Build an inverted index in which list ``i`` holds the indices where ``codes`` equals ``i``."""
        return cls(
            np.argsort(codes, kind="stable"), lengths_to_offsets(np.bincount(codes))
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        positions = Ragged.ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        return positions.holding(self.values[positions.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def starts_run(self) -> np.ndarray:
        """Return a mask of the values that are first in their list or differ from the previous value."""
        is_run_start = starts_run(self.values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return is_run_start

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = self.holding(self.values.copy())
        for values in sorted_lists:
            values.sort()
        return sorted_lists.where(sorted_lists.starts_run())

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.values, self.offsets)


@dataclass(frozen=True)
class Words:
    """Texts split on ASCII whitespace, stored as a flat array of words with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        values = tokens.flatten()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        non_empty = pc.binary_length(values).to_numpy() > 0
        if non_empty.all():
            return cls(values, offsets)
        return cls(
            values.filter(non_empty),
            offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def joined(self, positions: Ragged) -> pa.Array:
        """Join the words at each list of positions into a space-separated string."""
        return pc.binary_join(
            to_list_array(self.values.take(positions.values), positions.offsets), " "
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Vectorised over 8-byte chunks; long words are hashed individually."""
        word_bytes = utf8_bytes(self.values)
        starts = word_bytes.offsets[:-1]
        lengths = word_bytes.lengths
        padded = np.concatenate([word_bytes.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        masks = np.array(
            [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
        )

        seeds = lengths.astype(np.uint64) * _ODD_MULTIPLIER
        hashes = mix64(seeds ^ (windows[starts] & masks.take(lengths, mode="clip")))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    windows[starts[pending] + offset]
                    & masks.take(remaining, mode="clip")
                )
            )
            pending = pending[remaining > 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(word_bytes[i]) for i in pending], np.uint64
        )
        return hashes


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into blocks with roughly ``block_bytes`` of ``text``."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(starts_run(byte_offsets // block_bytes)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each string's UTF-8 bytes."""
    if len(texts) == 0:
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the window of ``n`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(n - 1, np.uint64)])
    ngrams = hashes.copy()
    for offset in range(1, n):
        ngrams *= _ODD_MULTIPLIER
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit keys."""
    keys = keys ^ (keys >> 30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each 64-bit key to one of ``num_partitions`` equal-width ranges."""
    return (((keys >> 32) * np.uint64(num_partitions)) >> 32).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def starts_run(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
