"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from ledger_lake.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges

# Results are ranked by one integer key: the dot product to eleven decimals, then index position.
_POSITION_BITS = 24
_MAX_POSITION = (1 << _POSITION_BITS) - 1
_SCALE = float(1 << 38)


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format. Vector ``i`` holds entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the vectors at the given row indices."""
        lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_bounds(lengths),
            self.terms[entry_indices],
            self.weights[entry_indices],
        )


class BlockMaxIndex:
    """Inverted index of non-negative unit vectors that stores each term's maximum weight per block.

    A block covers ``block_size`` consecutive vectors. The more similar they are, the tighter its
    upper bound, and the more blocks a search can skip.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64):
        if len(vectors) > _MAX_POSITION:
            raise ValueError(f"an index holds at most {_MAX_POSITION} vectors")
        self._size = len(vectors)
        self._block_size = block_size
        n_blocks = -(-len(vectors) // block_size)
        block_ids, local_positions = np.divmod(
            parent_indices(vectors.bounds), block_size
        )
        posting_block = vectors.terms * n_blocks + block_ids
        order = np.argsort(posting_block, kind="stable")
        self._postings = lengths_to_bounds(
            np.bincount(posting_block, minlength=n_terms * n_blocks)
        )
        self._places = local_positions[order]
        self._weights = vectors.weights[order]
        self._block_max = np.zeros((n_blocks, n_terms))
        np.maximum.at(self._block_max, (block_ids, vectors.terms), vectors.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and dot products of each query's top ``k`` vectors, best first.

        Ties are broken by lowest position. Each query scans blocks in descending order of upper
        bound, and stops once no remaining block can beat its k-th result.
        """
        top_keys = np.full((len(queries), min(k, self._size)), -1, dtype=np.int64)
        upper_bounds = self._promise(queries)
        active = np.arange(len(queries) if self._size else 0)
        while len(active):
            block_ids = upper_bounds[active].argmax(axis=1)
            can_improve = upper_bounds[active, block_ids] > top_keys[active, 0]
            active = active[can_improve]
            block_ids = block_ids[can_improve]
            upper_bounds[active, block_ids] = -1
            candidate_keys = np.hstack(
                [top_keys[active], self._read(queries.take(active), block_ids)]
            )
            top_keys[active] = np.sort(candidate_keys, axis=1)[:, self._block_size :]
        top_keys = top_keys[:, ::-1]
        return (
            _MAX_POSITION - (top_keys & _MAX_POSITION),
            (top_keys >> _POSITION_BITS) / _SCALE,
        )

    def _promise(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the rank key for each query and block."""
        query_ids = parent_indices(queries.bounds)
        upper_bounds = np.zeros((len(queries), len(self._block_max)))
        for block_id, max_weights in enumerate(self._block_max):
            products = queries.weights * max_weights[queries.terms]
            upper_bounds[:, block_id] = np.bincount(query_ids, products, len(queries))
        return _encode_rank_keys(
            np.minimum(upper_bounds, 1),
            np.arange(len(self._block_max)) * self._block_size,
        )

    def _read(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Score all vectors in each query's selected block and return their rank keys."""
        query_ids = parent_indices(queries.bounds)
        block_size = self._block_size
        posting_block = queries.terms * len(self._block_max) + block_ids[query_ids]
        lengths = self._postings[posting_block + 1] - self._postings[posting_block]
        postings = concat_ranges(self._postings[posting_block], lengths)
        scores = np.bincount(
            np.repeat(query_ids * block_size, lengths) + self._places[postings],
            np.repeat(queries.weights, lengths) * self._weights[postings],
            len(queries) * block_size,
        )
        positions = block_ids[:, None] * block_size + np.arange(block_size)
        return np.where(
            positions < self._size,
            _encode_rank_keys(scores.reshape(-1, block_size), positions),
            -1,
        )


def _encode_rank_keys(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (
        np.rint(scores * _SCALE).astype(np.int64) << _POSITION_BITS
        | _MAX_POSITION - positions
    )
