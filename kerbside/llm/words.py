"""Tokenise batches of texts into flat arrays of words and hashed n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# For n from 0 to 8, the mask that keeps the first n of eight bytes.
_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer that spreads values evenly over the high and low bits."""
    values = values ^ (values >> 32)
    for shift in (29, 32):
        values *= _HASH_MULTIPLIER
        values ^= values >> shift
    return values


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols to 64 bits. The high bits are best mixed."""
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


class TokenisedTexts:
    """A batch of non-null texts, split into words on ASCII whitespace.

    ``content`` holds the concatenated UTF-8 texts. ``starts`` and ``ends`` are each word's byte
    offsets into it, and ``counts`` is the number of words per text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.content = b" ".join([b"", *encoded, b" " * 16])
        self._octets = np.frombuffer(self.content, np.uint8)
        is_space = (self._octets == 0x20) | (
            (self._octets >= 0x09) & (self._octets <= 0x0D)
        )
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        text_starts = np.cumsum(self.counts) - self.counts
        return np.arange(len(self)) - np.repeat(text_starts, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Words of up to 16 bytes are hashed as two 64-bit integers."""
        # XOR swaps space and NUL, so NUL bytes in a word cannot be confused with masked-out bytes.
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self._octets ^ 0x20, strides=1
        )
        lengths = self.ends - self.starts
        hashes = np.zeros(len(self), np.uint64)
        for offset in (0, 8):
            byte_masks = _BYTE_MASKS.take(lengths - offset, mode="clip")
            hashes = mix64(hashes + (uint64_view[self.starts + offset] & byte_masks))
        long_word_indices = np.flatnonzero(lengths > 16)
        hashes[long_word_indices] = string_hashes(self._spelt(long_word_indices))
        return hashes

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return pa.array(self.hashes).dictionary_encode().indices.to_numpy()

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        word_indices = np.zeros(self.codes.max(initial=-1) + 1, np.int64)
        word_indices[self.codes] = np.arange(len(self))
        return self._spelt(word_indices)

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of ``width`` words in their text."""
        return self.positions + width <= np.repeat(self.counts, self.counts)

    def ngrams(self, width: int, symbols: np.ndarray | None = None) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text.

        If given, ``symbols`` (one per word) are used instead of the word hashes.
        """
        indices = np.arange(len(self)) + self.owners * (width - 1)
        padded = np.zeros(len(self) + len(self.counts) * (width - 1), np.uint64)
        padded[indices] = self.hashes if symbols is None else symbols
        return mix64(window_hashes(padded, width)[indices])

    def sets(
        self, values: np.ndarray, mask: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return each text's distinct per-word ``values``, optionally filtered by ``mask``."""
        counts = self.counts
        if mask is not None:
            values, counts = values[mask], np.bincount(
                self.owners[mask], minlength=len(counts)
            )
        return [
            distinct(group.ravel())
            for group in np.split(values, np.cumsum(counts))[:-1]
        ]

    def _spelt(self, word_indices: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self.content),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return gaps_and_words.take(2 * word_indices + 1)
