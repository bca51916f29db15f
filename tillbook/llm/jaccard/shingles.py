"""Convert texts to sets of hashed word shingles."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    counts_to_bounds,
    hash_windows,
    owners,
    positions_in_ranges,
    split_words,
    to_terminated_bytes,
)


@dataclass(frozen=True)
class Similarity:
    """Match criteria: shingle ``width`` in words and minimum Jaccard similarity in ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not (self.width > 0 and 0 < self.percent <= 100):
            raise ValueError("need a positive width and a percentage from 1 to 100")


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct 64-bit shingle hashes, concatenated into one array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return each set's digest as two 64-bit integers. Equal sets have equal digests."""
        sets = (
            self.hashes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )
        digest_bytes = b"".join(
            hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.hashes)


def build_shingle_sets(texts: pa.StringArray, width: int) -> ShingleSets:
    """Build each text's shingle set, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(*to_terminated_bytes(pc.ascii_lower(texts)))
    # Zero-pad after each text so that short texts still fill one shingle.
    pad_offsets = (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(len(words.hashes) + pad_offsets[-1], np.uint64)
    padded[np.arange(len(words.hashes)) + pad_offsets[owners(words.bounds)]] = (
        words.hashes
    )

    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    bounds = counts_to_bounds(counts)
    starts = np.repeat((words.bounds + pad_offsets)[:-1], counts) + positions_in_ranges(
        bounds
    )
    hashes = hash_windows(padded, width)[starts].view(np.int64)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()

    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first)
    return ShingleSets(
        hashes[unique_indices[:-1]], np.searchsorted(unique_indices, bounds)
    )
