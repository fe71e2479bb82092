"""Rabin-Karp fingerprints of all word n-grams in a text, computed from polynomial prefix hashes.

Words are separated by spaces and segments by newlines. A *pointer* encodes an n-gram occurrence
as ``start * max_words + extra``: the index of its first word and its number of additional words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from synweave.llm.batches import sizes_to_offsets

POINTER_BITS = 23

# Number of chunks to split the n-grams into for steps that allocate many temporary arrays.
_PARTS = 16

# Two odd 64-bit multipliers: the polynomial base and a bit-mixing constant.
_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class PrefixPolynomials:
    """Prefix hashes modulo 2 ** 64 that fingerprint any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(values), pow(_BASE, -1, 1 << 64), np.uint64)
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        for _ in range(2):
            hashes ^= hashes >> np.uint64(31)
            hashes *= _HASH_MULTIPLIER
        return hashes


class NGrams:
    """A text's n-grams of up to ``max_words`` words that don't cross a segment boundary."""

    def __init__(self, text: bytes | pa.Buffer, max_words: int):
        self._max_words = max_words
        self._data = np.frombuffer(text, np.uint8)
        in_word = is_word_byte(self._data)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self._starts = boundaries[::2]
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(boundaries[1::2] - self._starts), self._data[in_word]),
        )
        self._words = pa.LargeStringArray.from_buffers(len(self._starts), *buffers)

    def tally(
        self, first_words: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the phrases that start within the first ``first_words`` words.

        Returns their fingerprints, pointers and counts. Occurrences are compared word by word
        before they are merged, so phrases with colliding fingerprints stay separate, although
        each one's count may be split across several entries.
        """
        encoded = self._words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_hashes = _word_fingerprints(encoded.dictionary) ^ np.uint64(seed)
        polynomials = PrefixPolynomials(word_hashes[word_ids])

        pointers, candidate_duplicates = self._in_fingerprint_order(
            polynomials, first_words
        )
        is_run_start = np.ones(len(pointers), bool)
        for chunk in np.array_split(candidate_duplicates, _PARTS):
            is_run_start[chunk] = self._differ(
                pointers[chunk - 1], pointers[chunk], word_ids
            )
        counts = np.diff(np.flatnonzero(is_run_start), append=len(pointers)).astype(
            np.int32
        )
        pointers = pointers[is_run_start]
        spans = (
            np.divmod(chunk, self._max_words)
            for chunk in np.array_split(pointers, _PARTS)
        )
        hashes = [
            polynomials.fingerprints(start, start + extra + 1) for start, extra in spans
        ]
        return np.concatenate(hashes), pointers, counts

    def spell(self, pointers: np.ndarray) -> pa.StringArray:
        """Return the phrase text for each pointer, with words joined by single spaces."""
        start, extra = np.divmod(pointers, self._max_words)
        offsets = sizes_to_offsets(extra + 1)
        word_indices = np.repeat(start - offsets[:-1], extra + 1) + np.arange(
            offsets[-1]
        )
        words = self._words.take(word_indices).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")

    def _in_fingerprint_order(
        self, polynomials: PrefixPolynomials, first_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pointers sorted by fingerprint, and indices that may repeat the previous phrase."""
        segment = np.searchsorted(np.flatnonzero(self._data == ord("\n")), self._starts)
        bits, keys = np.uint64(POINTER_BITS), []
        for extra in range(min(self._max_words, len(segment))):
            start = np.flatnonzero(
                (segment[: len(segment) - extra] == segment[extra:])[:first_words]
            )
            hashes = polynomials.fingerprints(start, start + extra + 1)
            keys.append(
                hashes >> bits << bits
                | (start * self._max_words + extra).view(np.uint64)
            )
        keys = np.concatenate(keys)
        keys.sort()
        pointers = keys.astype(np.int32) & ((1 << POINTER_BITS) - 1)
        keys >>= bits
        return pointers, np.flatnonzero(keys[1:] == keys[:-1]) + 1

    def _differ(
        self, left: np.ndarray, right: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        (a, a_extra), (b, b_extra) = (
            np.divmod(side, self._max_words) for side in (left, right)
        )
        mismatch = a_extra != b_extra
        for n in range(self._max_words):
            mismatch |= (
                word_ids[a + np.minimum(n, a_extra)]
                != word_ids[b + np.minimum(n, b_extra)]
            )
        return mismatch


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & (data != ord("\n"))


def _word_fingerprints(words: pa.LargeStringArray) -> np.ndarray:
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
    data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
    return PrefixPolynomials(data.astype(np.uint64) + 1).fingerprints(
        offsets[:-1], offsets[1:]
    )
