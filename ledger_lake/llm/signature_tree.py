"""An exact Jaccard join of two collections of sets, by dual traversal of their signature trees."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ledger_lake.llm.arrays import parent_indices

_FAN_OUT = 8
_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class TokenSets:
    """Token sets with the given ``sizes``. Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``.

    Tokens that appear in only one set may be omitted.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class _Level:
    """One tree level: each node's union and intersection bitmaps and its min and max set size."""

    in_any: np.ndarray
    in_all: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.smallest), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.in_any, offsets),
            np.bitwise_and.reduceat(self.in_all, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
        )


def find_similar_sets(
    left: TokenSets, right: TokenSets, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) pairs with Jaccard similarity >= ``threshold``.

    A node pair is pruned if the upper bound on its overlap is too small, and accepted in full if
    the lower bound is large enough. Otherwise its children are compared. Each token has its own
    bit, so the bounds are exact at the leaves and no verification step is needed.
    """
    vocabulary, bits = np.unique(
        np.append(left.tokens, right.tokens), return_inverse=True
    )
    sides = zip((left, right), np.split(bits, [len(left.tokens)]))
    positions, leaves = zip(
        *(_build_leaves(sets, side_bits, len(vocabulary)) for sets, side_bits in sides)
    )
    levels = [leaves]
    while max(len(level.smallest) for level in levels[-1]) > 1:
        levels.append([level.parents() for level in levels[-1]])

    accepted = np.zeros((1, 1), dtype=bool)
    candidates = np.ones((1, 1), dtype=bool)
    for lhs, rhs in reversed(levels):
        parents = np.ix_(
            *(np.arange(len(level.smallest)) // _FAN_OUT for level in (lhs, rhs))
        )
        accepted = accepted[parents]
        candidates = candidates[parents]
        i, j = np.nonzero(candidates)

        max_overlap = _common_bits(lhs.in_any, rhs.in_any, i, j)
        max_overlap = np.minimum(
            max_overlap, np.minimum(lhs.largest[i], rhs.largest[j])
        )
        union = (
            np.maximum(lhs.smallest[i], max_overlap)
            + np.maximum(rhs.smallest[j], max_overlap)
            - max_overlap
        )
        candidates[i, j] = can_match = meets_jaccard_threshold(
            max_overlap, union, threshold
        )
        if lhs is leaves[0]:
            break

        i, j = i[can_match], j[can_match]
        min_overlap = _common_bits(lhs.in_all, rhs.in_all, i, j)
        accepted[i, j] = meets_jaccard_threshold(
            min_overlap, lhs.largest[i] + rhs.largest[j] - min_overlap, threshold
        )
        candidates &= ~accepted
    return (accepted | candidates)[np.ix_(*positions)]


def meets_jaccard_threshold(overlap, union, threshold: Fraction):
    """Check ``overlap / union >= threshold`` with integer arithmetic. Accepts arrays or columns."""
    return overlap * threshold.denominator >= union * threshold.numerator


def _build_leaves(
    sets: TokenSets, bits: np.ndarray, n_bits: int
) -> tuple[np.ndarray, _Level]:
    """Return each set's leaf position and the leaf level.

    Leaves are sorted by minimum token, which similar sets tend to share, and then by size.
    """
    set_idx = parent_indices(sets.bounds)
    min_bit = np.full(len(sets.sizes), n_bits)
    np.minimum.at(min_bit, set_idx, bits)
    order = np.lexsort((sets.sizes, min_bit))
    positions = np.argsort(order)
    bitmaps = np.zeros((len(order), n_bits // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(
        bitmaps, (positions[set_idx], bits // 64), (1 << bits % 64).view(np.uint64)
    )
    return positions, _Level(bitmaps, bitmaps, sets.sizes[order], sets.sizes[order])


def _common_bits(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(i), dtype=np.int64)
    batch_size = _WORD_BATCH_SIZE // left.shape[1] + 1
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[i[batch]] & right[j[batch]]).sum(axis=1)
    return counts
