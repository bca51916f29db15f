"""Vectorized splitting and hashing of texts, directly on their UTF-8 bytes.

Items from multiple texts are stored in one flat array, with ``bounds`` holding the offsets:
the items of text ``i`` are ``items[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts: the starting byte offset and hash of each word, plus per-text bounds."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks, where ``codes`` are indices into ``distinct``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def get_bytes_and_bounds(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array, which must not contain nulls."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array in which each value holds the raw bytes of one range of items."""
    offsets = (bounds * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_ranges(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each item within its range."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def sum_ranges(
    items: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the items in each range, returning zero for empty ranges."""
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(items, bounds[:-1][non_empty], dtype=dtype)
    return totals


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items that occur more than once in a sorted array."""
    mask = np.zeros(len(sorted_values), bool)
    adjacent_equal = sorted_values[1:] == sorted_values[:-1]
    mask[1:] = adjacent_equal
    mask[:-1] |= adjacent_equal
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    bounds = counts_to_bounds(block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * positions_in_ranges(bounds)
    remaining = np.repeat(ends, block_counts) - block_starts
    blocks = uint64_view[block_starts] & _BYTE_MASKS[np.minimum(remaining, 8)]
    return sum_ranges(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA), bounds, np.uint64
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(combined)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def to_terminated_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the resulting bytes and bounds."""
    return get_bytes_and_bounds(pc.binary_join_element_wise(texts, "", "\n"))


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split the output of :func:`to_terminated_bytes` into words on ASCII whitespace."""
    word_boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2]
    return Words(
        starts, hash_ranges(data, starts, ends), np.searchsorted(starts, bounds)
    )


def split_chunks(
    texts: pa.StringArray,
    refine: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Chunks:
    """Prefix each non-empty text with a space and split it before every run of spaces.

    ``refine`` receives the bytes and split points, and returns those points plus any it adds.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, bounds = get_bytes_and_bounds(prefixed)
    space_mask = data == 0x20
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = space_mask[1:] & ~space_mask[:-1]
    split_mask[bounds] = True
    splits = np.flatnonzero(split_mask)
    if refine:
        splits = refine(data, splits)
    encoded = to_binary_array(data, splits).dictionary_encode()
    return Chunks(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(splits, bounds)
    )
