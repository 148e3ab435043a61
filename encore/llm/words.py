"""Vectorised words and shingles of whole text columns, for use inside Arrow-based tasks.

A text is handled as its UTF-8 bytes. A word is a run of bytes that a 256-entry table marks as
word bytes; A-Z count as a-z. Every word and every run of k words gets a 64-bit hash, and equal
hashes stand for equal words: two different ones meet with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

#: Everything but blanks and control white space.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII digits and letters, and all that lies beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_STEP = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(_LOWER.astype(np.uint64) + np.uint64(1))


@dataclass
class Words:
    """The words of some consecutive texts: word i of text t is `hashes[first[t] + i]`."""

    hashes: np.ndarray
    first: np.ndarray  # one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `max_bytes`; a longer text stands alone.

    Yields first row, row after the last, the bytes, and where each text starts in them (plus the end).
    Null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + max_bytes, "right")) - 1)
        yield a, b, raw[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        a = b


def split_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    """Hash every word of the texts in one slice."""
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    value = _BYTE[data[starts[0] :]] * powers[place]
    value[~inside[starts[0] :]] = 0
    return Words(mix(np.add.reduceat(value, starts - starts[0])), first)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of k words, and whether the run lies within one text.

    Entry i starts at word i; runs that leave their text are marked False.
    """
    n = len(words.hashes)
    out, left = np.full(n, k, np.uint64), np.repeat(words.first[1:], words.counts) - np.arange(n)
    for j in range(min(k, n)):
        out[: n - j] = out[: n - j] * _STEP + words.hashes[j:]
    return mix(out), left >= k


def shingle_sets(words: Words, k: int) -> Words:
    """Each text's distinct k-word shingles, ascending; a text of fewer words is one shingle, one without words none."""
    hashes, whole = shingles(words, k)
    short = np.flatnonzero((words.counts > 0) & (words.counts < k))
    for t in short:
        run = Words(words.hashes[words.first[t] : words.first[t + 1]], np.array([0, words.counts[t]]))
        hashes[words.first[t]], whole[words.first[t]] = shingles(run, int(words.counts[t]))[0][0], True
    first = np.concatenate([[0], np.cumsum(whole)])[words.first]
    hashes = hashes[whole]
    for a, b in zip(first[:-1], first[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return Words(hashes[new], np.concatenate([[0], np.cumsum(new)])[first])
