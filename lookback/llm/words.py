"""Hashes of words and word shingles over whole Arrow text columns.

The operators that compare or count words work on 64-bit word hashes computed with
numpy straight from the UTF-8 buffer of an Arrow batch, so no Python string is made
per word.  A word's hash depends on its bytes alone; different words share one with a
probability of about 2**-60, and all users of this module accept that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space and the control characters U+0009 to U+000D.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

SHINGLE_WORDS = 5
# Texts are handled in groups of about this many bytes, which bounds the working memory.
GROUP_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values get unrelated results."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text starts; nulls are empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


class WordHasher:
    """Finds the words of texts (runs of bytes that are no separator) and hashes them."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower_case: bool = True):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        self.value = random_words(256, seed=1)
        if lower_case:
            self.value[65:91] = self.value[97:123]
        self._powers(1 << 16)

    def _powers(self, n: int) -> None:
        factors = np.ones((2, n), np.uint64)
        factors[0, 1:], factors[1, 1:] = _MULTIPLIER, _INVERSE
        self.power, self.inverse = np.cumprod(factors, axis=1)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of each text's first word."""
        here = self.in_word[data]
        before, after = np.zeros_like(here), np.zeros_like(here)
        before[1:], after[:-1] = here[:-1], here[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner], after[inner - 1] = False, False
        starts = np.flatnonzero(here & ~before)
        return starts, np.flatnonzero(here & ~after) + 1, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each word, in blocks that keep the prefix sums small."""
        out, done = np.empty(len(starts), np.uint64), 0
        while done < len(starts):
            base = starts[done]
            to = max(done + 1, int(np.searchsorted(ends, base + len(self.power), "right")))
            size = int(ends[to - 1] - base)
            if size > len(self.power):
                self._powers(2 * size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.value[data[base:base + size]] * self.power[:size], out=sums[1:])
            s, e = starts[done:to] - base, ends[done:to] - base
            out[done:to] = (sums[e] - sums[s]) * self.inverse[s] + (e - s).astype(np.uint64)
            done = to
        return mix(out)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the index of each text's first word."""
        starts, ends, first = self.spans(data, offsets)
        return self.hashes(data, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, repeats included, and the
    index of each text's first one.  A text with fewer words has its whole sequence as
    the only run; a text without words has none."""
    factors = random_words(size, seed=2) | np.uint64(1)
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    start = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    total = length.astype(np.uint64)
    for k in range(size):
        total += np.where(k < length, padded[at + k], np.uint64(0)) * factors[k]
    return mix(total), start
