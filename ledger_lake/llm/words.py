"""Vectorised word tokenisation and 64-bit fingerprints of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants: the increment and the two finaliser multipliers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into a UTF-8 buffer.

    ``data`` holds the texts, each followed by a space, and ``offsets`` holds their start offsets.
    Text ``i`` contains the words with indices in ``[bounds[i], bounds[i + 1])``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a fingerprint per word, hashing eight bytes of every word per vectorised step."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        chunks = np.ndarray(len(self.data), dtype="<u8", buffer=padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_GOLDEN_GAMMA)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (chunks[self.starts[pending] + offset] & masks)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(2 * indices)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising the words."""
    data, offsets = _spaced_bytes(texts)
    return _words(data, offsets, (data != ord(" ")) & ~between(data, "\t", "\r"))


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, so that matching ignores case and punctuation."""
    data, offsets = _spaced_bytes(pc.utf8_lower(texts))
    is_word_byte = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # Match spaces and punctuation in U+0080-00BF, U+2000-203F and U+3000-303F by leading bytes.
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    is_word_byte[
        np.concatenate([latin, latin + 1, general, general + 1, general + 2])
    ] = False
    return _words(data, offsets, is_word_byte)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


class RunHasher:
    """A polynomial rolling hash that fingerprints any run of words in O(1) using prefix sums."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes) + 1, base, dtype=np.uint64))

        self._sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * compute_powers(_GOLDEN_GAMMA)[:-1], out=self._sums[1:])
        self._inverse_powers = compute_powers(pow(_GOLDEN_GAMMA, -1, 1 << 64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the fingerprint of each word range ``[start, end)``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def of_all(self, length: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``length`` words."""
        return self.of(slice(max(len(self._sums) - length, 0)), slice(length, None))


def _spaced_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32, count=len(padded) + 1)
    return np.frombuffer(data or b"", dtype=np.uint8, count=offsets[-1]), offsets


def _words(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
