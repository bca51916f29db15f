"""Segmentation lattices over a subword vocabulary, with likelihoods and expected piece counts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import get_bytes_and_bounds

_DEAD_END, _ROOT = 0, 1

# A lattice takes one step per byte of its longest chunk, so longer chunks are split into parts.
PART_BYTES = 240


class Vocabulary:
    """A trie of UTF-8 encoded pieces, with byte fallback so that any text can be segmented."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.pieces = sorted(
            {*map(str.encode, pieces), *(bytes([byte]) for byte in range(256))}
        )
        nodes = {b"": _ROOT}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        self.children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node
        self.piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = range(len(self.pieces))
        self._adjacent = np.zeros((256, 256), bool)
        for prefix in nodes:
            if len(prefix) > 1:
                self._adjacent[prefix[-2], prefix[-1]] = True

    def cut_long_chunks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``offsets`` with an extra split point per ``PART_BYTES`` window of a long chunk.

        Each window is split at its last safe boundary, between two bytes never adjacent in a piece.
        Every segmentation breaks there, so the parts' likelihoods multiply to exactly the chunk's.
        A window with no safe boundary is split at its end, which excludes pieces spanning it.
        """
        new_offsets = []
        for chunk_idx in np.flatnonzero(np.diff(offsets) > PART_BYTES):
            chunk = data[offsets[chunk_idx] : offsets[chunk_idx + 1]]
            safe_splits = np.flatnonzero(
                np.append(True, ~self._adjacent[chunk[:-1], chunk[1:]])
            )
            ends = np.arange(PART_BYTES, len(chunk), PART_BYTES)
            last = safe_splits[np.searchsorted(safe_splits, ends, "right") - 1]
            new_offsets.append(
                offsets[chunk_idx] + np.where(last > ends - PART_BYTES, last, ends)
            )
        return (
            np.sort(np.concatenate([offsets, *new_offsets]), kind="stable")
            if new_offsets
            else offsets
        )


class _Edges(NamedTuple):
    """Indices of the chunks whose bytes ``start:end`` match a piece, and the matching piece ids."""

    start: int
    end: int
    chunks: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A segmentation lattice, processed one byte position at a time and vectorised across chunks.

    Chunks are sorted by descending length, so those active at any position form a prefix.
    """

    def __init__(self, chunks: pa.BinaryArray, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._data, bounds = get_bytes_and_bounds(chunks)
        lengths = np.diff(bounds)
        self._order = np.argsort(-lengths)
        self._starts = bounds[self._order]
        self._reaching = np.append(np.bincount(lengths)[::-1].cumsum()[::-1], 0)

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return each chunk's marginal log likelihood per column of piece log probabilities."""
        forward = self._forward(self._edges(), log_p)
        totals = np.empty_like(forward[0])
        for position, scores in enumerate(forward):
            ending = slice(self._reaching[position + 1], self._reaching[position])
            totals[self._order[ending]] = scores[ending]
        return totals

    def expected_counts(self, log_p: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece when chunk ``i`` occurs ``weights[i]`` times.

        Each chunk's weight is propagated backward from its end, and split among the incoming edges
        at every position in proportion to their forward probabilities.
        """
        edges = list(self._edges())
        forward = self._forward(edges, log_p)
        flow = [np.zeros(len(scores)) for scores in forward]
        for position, inflow in enumerate(flow):
            ending = slice(self._reaching[position + 1], self._reaching[position])
            inflow[ending] = weights[self._order[ending]]
        counts = np.zeros(len(log_p))
        for start, end, chunks, pieces in reversed(edges):
            edge_probs = np.exp(
                forward[start][chunks] + log_p[pieces] - forward[end][chunks]
            )
            edge_counts = flow[end][chunks] * edge_probs
            flow[start][chunks] += edge_counts
            np.add.at(counts, pieces, edge_counts)
        return counts

    def _forward(self, edges: Iterable[_Edges], log_p: np.ndarray) -> list[np.ndarray]:
        """Compute the marginal log probability of each chunk's prefix at every position."""
        forward = [
            np.full((count, *log_p.shape[1:]), -np.inf) for count in self._reaching[:-1]
        ]
        forward[0][:] = 0
        for start, end, chunks, pieces in edges:
            edge_scores = forward[start].take(chunks, axis=0) + log_p.take(
                pieces, axis=0
            )
            forward[end][chunks] = np.logaddexp(
                forward[end].take(chunks, axis=0), edge_scores
            )
        return forward

    def _edges(self) -> Iterator[_Edges]:
        children = self._vocabulary.children.ravel()
        piece_at = self._vocabulary.piece_at
        for start in range(len(self._reaching) - 2):
            chunks = np.arange(self._reaching[start + 1])
            nodes, end = np.full(len(chunks), _ROOT), start
            while len(chunks):
                next_bytes = self._data[end:].take(self._starts.take(chunks))
                nodes = children.take(nodes * 256 + next_bytes).astype(np.intp)
                end = end + 1
                pieces = piece_at.take(nodes)
                matched = np.flatnonzero(pieces >= 0)
                yield _Edges(start, end, chunks.take(matched), pieces.take(matched))
                active = np.flatnonzero(
                    (nodes != _DEAD_END) & (chunks < self._reaching[end + 1])
                )
                chunks = chunks.take(active)
                nodes = nodes.take(active)
