"""Words and word shingles of a batch of texts as flat NumPy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A-Z count as a-z. The work is done on the UTF-8 bytes of a whole slice
of documents at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), np.uint64)
    if n:
        out[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and its n+1 offsets into them; null is empty."""
    texts = texts.cast(pa.large_binary())
    texts = pc.fill_null(texts, b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_spans(raw: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n+1 offsets of the texts into the words.

    Words are also cut before the bytes that `cuts` marks.
    """
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SPACES[raw]
    joined = inside[1:] & inside[:-1]  # bytes k-1 and k lie in one word
    joined[offsets] = False
    if cuts is not None:
        joined[:-1][cuts] = False
    starts = np.flatnonzero(inside[1:-1] & ~joined[:-1])
    ends = np.flatnonzero(inside[1:-1] & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def separated(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """How many words, cut ones included, stand in each string of `length` bytes from `starts`."""
    inside = ~_SPACES[raw]
    begun = np.cumsum(np.concatenate([[False], inside[1:] & ~inside[:-1]]))
    return inside[starts] + begun[starts + length - 1] - begun[starts]


@lru_cache(2)
def _slice_powers(base: int) -> np.ndarray:
    return powers(base, 2 * SLICE_BYTES)


class Substrings:
    """Hashes of any substrings of some bytes, from one pass of prefix sums."""

    def __init__(self, raw: np.ndarray):
        up, self.down = ((_slice_powers if len(raw) < 2 * SLICE_BYTES else partial(powers, n=len(raw) + 1))(base) for base in (_BASE, _INVERSE))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=self.sums[1:])

    def hashes(self, starts, ends) -> np.ndarray:
        """A 64-bit hash of each raw[start:end], wherever it stands. Arguments: indexes or slices."""
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    return Substrings(_LOWER[raw]).hashes(starts, ends)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `width` words within each text, and their n+1 offsets.

    A text with fewer words has one run of them all; a text without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    first = offsets[owner] + np.arange(at[-1]) - at[owner]
    length = np.minimum(counts[owner], width)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = length.astype(np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            out = out * np.uint64(_BASE) + np.where(k < length, padded[first + k], np.uint64(0))
    return mix(out), at


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their n+1 offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of rows: first row, end row, its texts' distinct shingles and their offsets."""
    raw, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, words = word_spans(part, at)
        yield first, last, *distinct_per_text(*shingles(word_hashes(part, starts, ends), words, width))
