"""Vectorised splitting and hashing of words for whole Arrow batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are found and hashed on the UTF-8 bytes of a batch at once, without a
Python object per word, so a pass over a corpus costs a few nanoseconds a byte. Equal words have
equal 64-bit hashes in every process and run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

# Words above this many bytes are hashed one by one, shorter ones all at once.
LONG_WORD = 256
# Bytes hashed at once; bounds the working memory at a few tens of MB for texts of any length.
SPAN = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a few texts: text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts) and the bytes they point into; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


class WordHasher:
    """Finds and hashes words. ``fold_case`` treats A-Z as a-z."""

    def __init__(self, fold_case: bool = False):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        if fold_case:
            values[65:91] = values[97:123]
        self.fold_case = fold_case
        self.values = values
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        base = 0xD1342543DE82EF95  # odd, so its powers have inverses modulo 2^64
        self.powers = self._powers(base)
        self.inverses = self._powers(pow(base, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        steps = np.full(SPAN + LONG_WORD + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def split(self, column: pa.Array) -> Words:
        offsets, data = text_buffers(column)
        first, data = int(offsets[0]), data[offsets[0]:offsets[-1]]
        bounds = offsets - first
        if not len(data):
            none = np.zeros(0, np.int64)
            return Words(np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64), none, none)
        inside = ~self.space[data]
        edge = np.zeros(len(data) + 1, bool)  # a text begins here
        edge[bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(np.searchsorted(starts, bounds), self._hashes(data, starts, ends), starts, ends)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            upto = int(np.searchsorted(starts, low + SPAN))
            s, e = starts[at:upto] - low, ends[at:upto] - low
            short = e - s <= LONG_WORD
            reach = int(e[short].max()) if short.any() else 0
            sums = np.zeros(reach + 1, np.uint64)
            np.cumsum(self.values[data[low:low + reach]] * self.powers[:reach], out=sums[1:])
            s2, e2 = np.minimum(s, reach), np.minimum(e, reach)
            found = mix((sums[e2] - sums[s2]) * self.inverses[s2] + (e2 - s2).astype(np.uint64))
            for i in np.flatnonzero(~short):
                word = data[low + s[i]:low + e[i]].tobytes()
                word = word.lower() if self.fold_case else word
                found[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            out[at:upto] = found
            at = upto
        return out


def text_blocks(column: pa.Array, max_bytes: int = 4 * SPAN) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes`` of text (a longer text stays whole), each with
    the index of its first row, so that working memory doesn't grow with the batch."""
    if not len(column):
        return
    offsets, _ = text_buffers(column)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        upto = min(upto, len(column))
        yield at, column.slice(at, upto - at)
        at = upto


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the bounds of each text's runs.
    A text of fewer words, but at least one, has its whole sequence as its only run."""
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    text = np.repeat(np.arange(len(counts)), sizes)
    at = words.bounds[text] + np.arange(bounds[-1]) - bounds[text]
    length = np.minimum(counts[text], n)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        there = k < length
        word = words.hashes[np.where(there, at + k, 0)] if len(at) else out
        out = np.where(there, mix(out * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(k + 1)), out)
    return out, bounds
