"""Whole columns of text as arrays: words, their hashes, and sums over them, without a loop per word.

An Arrow column keeps its texts in one buffer. The functions here find the words of that
buffer with numpy and hash them all at once, so that operators can work on millions of
words a second inside their tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; arrays over them take some fifty times as much.
SLICE_BYTES = 1 << 19
#: As much for those that look words up in a lexicon, which has a cost of its own each time.
LOOKUP_BYTES = 2 << 20
#: ASCII white space: the space and the bytes from tab to carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a letter nor a digit. Bytes of other scripts are letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Keep the first so many of eight bytes.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_SEEDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))
#: Odd multipliers.
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of strings, null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text each; a longer text has its own range.

    A worker goes on to other tasks, so memory that Arrow no longer needs is given back after the last.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()


def portions(text: pa.Array, limit: int = LOOKUP_BYTES) -> Iterator[pa.Array]:
    """Some texts as they are, or one long text cut into parts of about ``limit`` bytes.

    It is cut before spaces that follow a visible ASCII character, where no tokenizer here joins
    anything. Only a text without such a place is worked on as a whole.
    """
    if len(text) != 1 or (size := text[0].as_buffer().size if text[0].is_valid else 0) <= 2 * limit:
        yield text
        return
    whole, start = text[0].as_buffer(), 0
    data = np.frombuffer(whole, np.uint8)
    cuts = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    while start < size:
        at = np.searchsorted(cuts, start + limit)
        stop = int(cuts[at]) if at < len(cuts) else size
        bounds = np.array([0, stop - start], np.int64)
        yield pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(bounds.tobytes()), whole.slice(start, stop - start)])
        start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can choose a bucket."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges between successive entries of ``first``; 0 for empty ranges."""
    out = np.zeros(len(first) - 1, dtype=values.dtype)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        out[full] = np.add.reduceat(values[: first[-1]], first[full])
    return out


@dataclass
class Words:
    """The words of some texts.

    data: the texts' bytes, one after the other; bounds: where each text starts, and the end.
    starts, ends: of each word in data. first: the number of words before each text, and of all.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    gap: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, gaps: np.ndarray = WHITE) -> "Words":
        """Words are the longest runs of bytes that ``gaps`` doesn't mark."""
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        gap = gaps[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:-1] = gap[1:] != gap[:-1]
        edge[bounds] = True
        at = np.flatnonzero(edge)
        word = ~gap[at[:-1]]
        starts, ends = at[:-1][word], at[1:][word]
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds), gap)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def text(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, seed: int = 0, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes.

        Other seeds (0 and 1) give independent hashes, for those who want 128 bits.
        """
        size = self.ends - self.starts
        if longest is not None:
            size = np.minimum(size, longest)
        out = mixed(size.astype(np.uint64) + _SEEDS[seed])
        # Eight bytes of every word that has so many left, at each step.
        eights = np.ndarray(len(self.data) + 1, "<u8", np.concatenate([self.data, np.zeros(8, np.uint8)]), strides=(1,))
        active, at, left = slice(None), self.starts, size
        while len(at):
            out[active] = mixed((out[active] ^ (eights[at] & _MASKS[np.minimum(left, 8)])) * _BASES[seed])
            more = np.flatnonzero(left > 8)
            active = more if isinstance(active, slice) else active[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``size`` successive words, the texts' borders aside: a Karp-Rabin rolling hash by doubling."""
    out, done, base = hashes, 1, _BASES[seed]
    parts: list[tuple[np.ndarray, int]] = []
    left = size
    while left:
        if left & 1:
            parts.append((out, done))
        left >>= 1
        if left:
            if len(out) <= done:
                return np.zeros(0, np.uint64)
            out = out[:-done] * np.uint64(pow(int(base), done, 1 << 64)) + out[done:]
            done *= 2
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, shift = np.zeros(count, np.uint64), 0
    for part, length in parts:
        total = total * np.uint64(pow(int(base), length, 1 << 64)) + part[shift : shift + count]
        shift += length
    return mixed(total)


def whole(first: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie within one text, by their first word."""
    count = max(0, int(first[-1]) - size + 1)
    left = np.repeat(first[1:], np.diff(first))[:count] - np.arange(count)
    return left >= size


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size says, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def units(words: Words) -> Words:
    """The texts cut before the white space that goes before each word, so that nothing is left out."""
    cut = np.zeros(len(words.data) + 1, bool)
    cut[words.ends] = cut[words.bounds] = True
    at = np.flatnonzero(cut)
    starts = at[:-1] if len(words.data) else at[:0]
    return Words(words.data, words.bounds, starts, at[1:], np.searchsorted(starts, words.bounds), words.gap)


class Lexicon:
    """Token ids of units of text. Each unit is encoded when it is first seen; common ones stay known.

    encode takes Words and returns the ids of all of them and how many each has. Units are told
    apart by a 64-bit hash. When more than ``limit`` are known, those that came only once go.
    """

    def __init__(self, encode: Callable[[Words], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self.hashes, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again, self.ids = np.zeros(0, bool), np.zeros(0, np.uint32)

    def _forget(self) -> None:
        kept = self.again if self.again.sum() <= self.limit // 2 else np.zeros(len(self.again), bool)
        self.ids = self.ids[stretches(self.at[kept], self.sizes[kept])]
        self.hashes, self.sizes = self.hashes[kept], self.sizes[kept]
        self.at, self.again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(self.hashes), bool)

    def lookup(self, parts: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in order, and how many each unit has."""
        distinct, first, of = np.unique(parts.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.limit:
            self._forget()
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == distinct
            self.again[place[known]] = True
        if not known.all():
            new = first[~known]
            ids, sizes = self.encode(Words(parts.data, parts.bounds, parts.starts[new], parts.ends[new], np.array([0, len(new)]), parts.gap))
            at = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            columns = (self.hashes, distinct[~known]), (self.at, at), (self.sizes, sizes), (self.again, False)
            self.hashes, self.at, self.sizes, self.again = (np.insert(old, place[~known], more) for old, more in columns)
            place = np.searchsorted(self.hashes, distinct)
        sizes = self.sizes[place][of]
        return self.ids[stretches(self.at[place][of], sizes)], sizes
