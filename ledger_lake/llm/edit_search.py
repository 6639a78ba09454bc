"""Approximate search for known word sequences in a text, under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, then advances or stays based on a random bit derived from the word and
step. An edit misaligns two walks, but they soon realign and then remain aligned. A small edit
distance thus becomes a small Hamming distance, which can be detected by sampling a few coordinates.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from ledger_lake.llm.arrays import concat_ranges
from ledger_lake.llm.words import mix64

_TABLES_PER_WALK = 4
_SAMPLED_COORDINATES = 4
_MAX_WALKS = 1024
_TRIALS = 1000
_WINDOW_BATCH_SIZE = 1024


class CgkHashes:
    """Independent CGK embeddings of fixed-width windows, each with bit-sampling hash functions."""

    def __init__(self, width: int, n_walks: int, rng: np.random.Generator):
        n_steps = 2 * width
        n_tables = n_walks * _TABLES_PER_WALK
        self._moves = _random_odd(rng, (n_steps, n_walks, 1))
        is_sampled = (
            rng.random((n_steps, n_tables)).argsort(axis=0) < _SAMPLED_COORDINATES
        )
        self._samplers = [np.flatnonzero(table_mask) for table_mask in is_sampled]
        self._factors = [
            _random_odd(rng, (len(tables), 1)) for tables in self._samplers
        ]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash windows (one row of words each) to bucket keys of shape (n_tables, n_windows)."""
        (n_windows, width), n_walks = windows.shape, self._moves.shape[1]
        words = windows.ravel()
        starts = np.arange(n_windows) * width
        positions = np.tile(starts, (n_walks, 1))
        keys = np.zeros((n_walks * _TABLES_PER_WALK, n_windows), dtype=np.uint64)
        for moves, tables, factors in zip(self._moves, self._samplers, self._factors):
            emitted = words[positions]
            keys[tables] += emitted[tables // _TABLES_PER_WALK] * factors
            positions = np.minimum(
                positions + (emitted * moves >> 63).view(np.int64), starts + width - 1
            )
        return keys


def calibrate_hashes(width: int, edits: int, recall: float) -> CgkHashes:
    """Build hash functions with enough walks to reach ``recall`` at the given number of edits.

    Recall is estimated on random windows with random substitutions, insertions and deletions.
    """
    rng = np.random.default_rng([width, edits])
    originals = _random_odd(rng, (_TRIALS, width + edits))
    edited = originals.copy()
    positions = np.arange(width + edits)
    for _ in range(edits):
        edit_position = rng.integers(width, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        source_idx = np.clip(
            positions + np.where(positions >= edit_position, shift, 0), 0, positions[-1]
        )
        is_new = (positions == edit_position) & (shift <= 0)
        shifted = np.take_along_axis(edited, source_idx, axis=1)
        edited = np.where(is_new, _random_odd(rng, (_TRIALS, 1)), shifted)

    n_walks = 1
    while n_walks <= _MAX_WALKS:
        hashes = CgkHashes(width, n_walks, rng)
        collides = hashes.keys(originals[:, :width]) == hashes.keys(edited[:, :width])
        if collides.any(axis=0).mean() >= recall:
            return hashes
        n_walks = math.ceil(1.5 * n_walks)
    raise ValueError(
        f"a recall of {recall} is out of reach for {edits} edits in {width} words"
    )


class WindowIndex:
    """LSH index of fixed-width sequences, probed with the sliding windows of a text."""

    def __init__(self, sequences: np.ndarray, edits: int, recall: float):
        self._width = sequences.shape[1]
        self._edits = edits
        self._hashes = calibrate_hashes(self._width, edits, recall)
        keys = self._hashes.keys(sequences).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._sequences = (order % len(sequences)).astype(np.int32)
        self._known_keys = _FingerprintPrefilter(keys)
        self._known_pairs = _FingerprintPrefilter(hash_bigrams(sequences).ravel())

    def probe(
        self, words: np.ndarray, bigrams: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window start offsets and the indices of the sequences they collide with.

        ``bigrams`` is :func:`hash_bigrams` of ``words``, and ``bounds`` holds the text offsets.
        """
        starts = self._worth_embedding(bigrams, len(words))
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE, None]
            last_word_idx = (
                bounds[np.searchsorted(bounds, batch_starts, side="right")] - 1
            )
            keys = self._hashes.keys(
                words[np.minimum(batch_starts + np.arange(self._width), last_word_idx)]
            )
            table_idx, window_idx = np.nonzero(self._known_keys.may_hold(keys))
            keys = keys[table_idx, window_idx]
            low = self._keys.searchsorted(keys)
            high = self._keys.searchsorted(keys, side="right")
            yield np.repeat(batch_starts[window_idx], high - low), self._sequences[
                concat_ranges(low, high - low)
            ]

    def _worth_embedding(self, bigrams: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start offsets of windows with enough indexed bigrams to be a possible match.

        An edit changes at most two bigrams, so this filter has no false negatives.
        """
        span = self._width + self._edits - 1
        cumulative_hits = np.zeros(n_words + span + 1, dtype=np.int32)
        cumulative_hits[1 : len(bigrams) + 1] = self._known_pairs.may_hold(bigrams)
        np.cumsum(cumulative_hits, out=cumulative_hits)
        window_hits = cumulative_hits[span : n_words + span] - cumulative_hits[:n_words]
        return np.flatnonzero(window_hits >= self._width - 1 - 2 * self._edits)


def hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Return a fingerprint for each pair of adjacent words."""
    return mix64(words[..., :-1]) + words[..., 1:]


def min_substring_edit_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and the first best match's end.

    Uses Myers's bit-parallel algorithm (1999): two bit vectors encode the positive and negative
    vertical deltas in a column of the distance matrix.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _FingerprintPrefilter:
    """Approximate membership filter on a fingerprint's leading bits, with no false negatives."""

    def __init__(self, fingerprints: np.ndarray):
        n_bits = min(len(fingerprints).bit_length() + 6, 24)
        self._shift = 64 - n_bits
        self._table = np.zeros(1 << n_bits, dtype=bool)
        self._table[fingerprints >> self._shift] = True

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        return self._table[(fingerprints >> self._shift).view(np.int64)]


def _random_odd(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
