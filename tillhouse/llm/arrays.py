"""Vectorised NumPy helpers for processing a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The hash base is odd so that it is invertible modulo 2**64. The multipliers come from the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total length."""
    ends = np.full(len(starts), total_length)
    ends[:-1] = starts[1:]
    return ends - starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` for each pair of start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of about ``target_size``, overshooting by less than a slice's last item."""
    boundaries = run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(values, pa.array(duplicates)).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each span of unsigned symbols, in constant time per span."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        (symbols + np.uint64(1)) * _powers(_HASH_BASE, len(symbols)),
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(pow(_HASH_BASE, -1, 2**64), len(prefix_sums))[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy view of ``data`` as binary strings, with ``lengths`` given in array elements."""
    offsets = pa.array(lengths_to_offsets(lengths) * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices of about ``target_bytes`` each, without splitting any text."""
    yield from slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )
    # Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation in later steps.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated into one byte array, each newline-terminated so that no word or line spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline, null_handling="replace"
        )
        _, offsets, data = terminated.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be sorted ascending."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.arange(len(counts)).repeat(counts)

    def words(self, separators: bytes) -> WordSpans:
        """Split the texts into words on the ``separators`` bytes, which must include the newline."""
        translation_table = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(
            self.data.tobytes().translate(translation_table), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return WordSpans(
            self,
            word_mask,
            starts,
            ends,
            self.owners(starts),
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts: each word's byte span and text index, and the offset of each text's first word."""

    texts: TextBuffer
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.data, self.starts, self.ends)

    def spellings(self) -> pa.BinaryArray:
        return to_binary_array(self.texts.data[self.inside], self.ends - self.starts)
