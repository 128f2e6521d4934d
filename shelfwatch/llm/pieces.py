"""SentencePiece encoding and decoding of whole columns, with a suffix array.

Texts are cut where no piece reaches across, mostly between words. A batch's distinct parts are
laid out as one text. A suffix array of it gives, by binary
search, all places where each piece of the vocabulary occurs. Sorted by position these are the
edges of a graph from each part's start to its end, and relaxing them in that order leaves the
last piece of every prefix. Of the pieces that could end there, byte-pair merging allows
exactly one: the one that no merge would have joined with the end of the piece before it. So
the ids are those of the reference merging procedure, without running it for each word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.text import LOOKUP_BYTES, Lexicon, Words, portions, slices, stretches, texts

#: Bytes of words with one suffix array. The graph over them takes some two hundred times as much.
CHUNK_BYTES = 1 << 18
#: A merge that never comes.
NEVER = np.int32(1 << 30)


def merged(symbols: list[bytes], ranks: dict[bytes, int]) -> tuple[list[bytes], tuple[bytes, bytes] | None]:
    """Join neighbours whose joint bytes are a piece, the best rank first and then from the left.

    Returns what is left and the last pair joined.
    """
    parts: list[bytes | None] = list(symbols)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue: list[tuple[int, int, int, bytes]] = []
    last = None

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < len(parts) and (rank := ranks.get(joint := parts[left] + parts[right])) is not None:
            heapq.heappush(queue, (rank, left, right, joint))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    while queue:
        _, left, right, joint = heapq.heappop(queue)
        if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joint or after[left] != right:
            continue
        last = (parts[left], parts[right])
        parts[left], parts[right] = joint, None
        after[left] = after[right]
        if after[right] < len(parts):
            before[after[right]] = left
        offer(before[left], left)
        offer(left, after[left])
    return [p for p in parts if p is not None], last


@dataclass
class Pieces:
    """A vocabulary with the tables that encoding needs. A piece's white-space mark is a space here.

    made: the place of a piece in the order of merges, -1 for single characters. left, right:
    the two pieces that it was joined from. pairs, joins: keys of two pieces whose joint is a
    piece, sorted, and when it is made.
    """

    path: str
    pieces: list[bytes]
    single: np.ndarray
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    joins: np.ndarray
    bytes_from: int

    @classmethod
    def read(cls, path: str) -> "Pieces":
        """From a byte-pair SentencePiece model with byte fallback and no normalisation."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        bytes_from = model.piece_to_id("<0x00>")
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [b""] * count
        for i in range(256):
            pieces[bytes_from + i] = bytes([i])
        for i in plain:
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
        single = np.zeros(count, bool)
        single[[i for i in plain if len(pieces[i].decode()) == 1]] = True
        scores = sorted({-model.get_score(i) for i in plain})
        order = {s: n for n, s in enumerate(scores)}
        ranks = {pieces[i]: order[-model.get_score(i)] for i in plain}
        ids = {pieces[i]: i for i in plain}
        made = np.full(count, NEVER, np.int32)
        left, right = np.full(count, -1, np.int32), np.full(count, -1, np.int32)
        made[single] = -1
        pairs = []
        for i in plain:
            if single[i]:
                continue
            text = pieces[i].decode()
            if text.strip(" "):  # runs of spaces are merged by the plain procedure
                rest, last = merged([c.encode() for c in text], ranks)
                if len(rest) == 1 and last and last[0] in ids and last[1] in ids:
                    made[i], left[i], right[i] = ranks[pieces[i]], ids[last[0]], ids[last[1]]
            for cut in range(1, len(text)):
                if (a := ids.get(text[:cut].encode())) is not None and (b := ids.get(text[cut:].encode())) is not None:
                    pairs.append((a * count + b, ranks[pieces[i]]))
        pairs.sort()
        return cls(path, pieces, single, made, left, right, np.array([k for k, _ in pairs], np.int64), np.array([r for _, r in pairs] + [NEVER], np.int32), bytes_from)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {self.pieces[k // len(self.pieces)] + self.pieces[k % len(self.pieces)]: int(r) for k, r in zip(self.pairs.tolist(), self.joins, strict=False)}

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {p: i for i, p in enumerate(self.pieces) if p and not self.bytes_from <= i < self.bytes_from + 256}

    @cached_property
    def sought(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces that a word can hold, in the order of their bytes, the bytes, and what comes after all that begin so."""
        ids = np.array(sorted((i for i in self.ids.values() if self.made[i] < NEVER), key=self.pieces.__getitem__), np.int64)
        return ids, np.array([self.pieces[i] for i in ids]), np.array([self.pieces[i] + b"\xff" for i in ids])

    @cached_property
    def adjacent(self) -> np.ndarray:
        """Which two bytes, as one number, stand side by side in any piece."""
        out = np.zeros(1 << 16, bool)
        out[[a << 8 | b for p in self.ids for a, b in zip(p, p[1:], strict=False)]] = True
        return out

    def parts(self, column: pa.Array) -> Words:
        """The texts cut wherever no piece reaches across, but never within a character."""
        words = Words.of(column)
        data = words.data
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.adjacent[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]] & ((data[1:] & 0xC0) != 0x80)
        cut[words.bounds] = True
        at = np.flatnonzero(cut)
        starts = at[:-1] if len(data) else at[:0]
        return Words(data, words.bounds, starts, at[1:], np.searchsorted(starts, words.bounds), words.gap)

    def plainly(self, text: bytes) -> list[int]:
        """The ids of a text by the merging procedure itself."""
        out = []
        for part in merged([c.encode() for c in text.decode()], self.ranks)[0]:
            out += [self.ids[part]] if part in self.ids else [self.bytes_from + b for b in part]
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces a and b side by side.

        Their ends meet through all stages of both being made, seen here from the last to the
        first. They join if, while two parts touch, the merge of both comes before either
        grows to its other side. Of equal merges the one further left comes first.
        """
        out = np.ones(len(a), bool)
        a, b, at = a.copy(), b.copy(), np.arange(len(a))
        a_grows, b_grows = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            key = a * np.int64(len(self.pieces)) + b
            place = np.searchsorted(self.pairs, key)
            join = np.where(self.pairs[np.minimum(place, len(self.pairs) - 1)] == key, self.joins[place], NEVER)
            joined = (join < a_grows) & (join <= b_grows) & (join < NEVER)
            out[at[joined]] = False
            go = ~joined & ((self.made[a] >= 0) | (self.made[b] >= 0))
            a, b, at, a_grows, b_grows = a[go], b[go], at[go], a_grows[go], b_grows[go]
            later = self.made[a] > self.made[b]
            a_grows, b_grows = np.where(later, self.made[a], a_grows), np.where(later, b_grows, self.made[b])
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return out

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place in the text where a piece occurs, and the piece: all ranges of a suffix array."""
        ids, sought, after = self.sought
        depth = sought.dtype.itemsize
        padded = np.concatenate([text, np.zeros(depth, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[: len(text)].copy().view(f"S{depth}")[:, 0]
        order = np.argsort(suffixes)
        low = np.searchsorted(suffixes, sought, "left", order)
        high = np.searchsorted(suffixes, after, "right", order)
        return order[stretches(low, high - low)], np.repeat(ids, high - low)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has, some words at a time."""
        chunk = np.cumsum(words.ends - words.starts) // CHUNK_BYTES
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(chunk)) + 1, [len(chunk)]])
        found = [self._encode(Words(words.data, words.bounds, words.starts[a:b], words.ends[a:b], words.first, words.gap)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        sizes = words.ends - words.starts
        data = words.data[stretches(words.starts, sizes)]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # Runs of spaces are left to the plain procedure, and so is the byte that ends a suffix.
        odd = np.flatnonzero((np.add.reduceat((data == 32).astype(np.int32), starts) > 1) | np.logical_or.reduceat(data == 0, starts))
        at, piece = self.edges(data)
        length = np.array([len(p) for p in self.pieces])
        inside = at + length[piece] <= np.repeat(ends, sizes)[at]
        at, piece = at[inside], piece[inside]
        # A character without a piece of its own goes by its bytes, which nothing joins.
        covered = np.zeros(len(data), bool)
        alone = self.single[piece]
        covered[stretches(at[alone], length[piece[alone]])] = True
        bare = np.flatnonzero(~covered)
        at, piece = np.concatenate([at, bare]), np.concatenate([piece, self.bytes_from + data[bare].astype(np.int64)])
        stop = at + length[piece]
        step = stop - np.repeat(starts, sizes)[at]
        order = np.argsort(step.astype(np.int32), kind="stable")
        at, piece, stop = at[order], piece[order], stop[order]
        borders = np.concatenate([[0], np.flatnonzero(np.diff(step[order])) + 1, [len(order)]])
        last = np.full(len(data) + 1, -1, np.int64)  # of each prefix; the end of one word isn't the start of the next
        opens = np.zeros(len(data) + 1, bool)
        opens[starts] = True
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            s, p = at[a:b], piece[a:b]
            before = last[s]
            fits = opens[s] | (before >= 0)
            check = np.flatnonzero(fits & ~opens[s])
            fits[check] = self.apart(before[check], p[check])
            last[stop[a:b][fits]] = p[fits]
        # Back from the words' ends.
        counts, found = np.zeros(len(starts), np.int64), []
        word, here = np.arange(len(starts)), ends.copy()
        while len(word):
            token = last[here]
            found.append((word, token))
            counts[word] += 1
            here = here - length[token]
            more = here > starts[word]
            word, here = word[more], here[more]
        for i in odd:
            counts[i] = len(self.plainly(data[starts[i] : ends[i]].tobytes()))
        out = np.zeros(counts.sum(), np.uint32)
        tail = np.cumsum(counts)
        usual = np.ones(len(starts), bool)
        usual[odd] = False
        for back, (word, token) in enumerate(found):
            out[tail[word[usual[word]]] - 1 - back] = token[usual[word]]
        for i in odd:
            out[tail[i] - counts[i] : tail[i]] = self.plainly(data[starts[i] : ends[i]].tobytes())
        return out, counts


#: What this worker knows of each vocabulary, from task to task.
_lexicons: dict[str, Lexicon] = {}


def token_ids(column: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and how many each has. The space that goes before a text is there already."""
    lexicon = _lexicons.setdefault(pieces.path, Lexicon(pieces.encode))
    found = []
    for part in portions(column):
        words = pieces.parts(pc.replace_substring(part, "▁", " "))  # the model's own mark for a space is one
        ids, sizes = lexicon.lookup(words)
        found.append((ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.first])))
    return found[0] if len(found) == 1 else (np.concatenate([ids for ids, _ in found]), sum(counts for _, counts in found))


def spaced(column: pa.Array) -> pa.Array:
    """The texts as the model sees them, with a space before each; null and empty ones are empty."""
    column, none = texts(column), pa.scalar("", pa.large_string())
    return pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, none))


def _encoded(columns: Iterator[pa.Array], pieces: Pieces) -> Iterator[pa.Array]:
    for column in columns:
        for start, stop in slices(column, LOOKUP_BYTES):
            found, sizes = token_ids(spaced(column.slice(start, stop - start)), pieces)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(found.astype(np.int32)))


def _decoded(column: pa.Array, pieces: Pieces) -> pa.Array:
    length = np.array([len(p) for p in pieces.pieces])
    table = pa.array(pieces.pieces, pa.large_binary())

    def joined(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy(zero_copy_only=False)
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(length[flat])])[np.concatenate([[0], np.cumsum(counts)])]
        data = np.frombuffer(table.take(pa.array(flat)).buffers()[2] or b"", np.uint8)[: bounds[-1]]
        # The space that the model puts before each text goes.
        kept = np.ones(len(data), bool)
        kept[bounds[:-1][bounds[1:] > bounds[:-1]]] = False
        ends = np.concatenate([[0], np.cumsum(np.maximum(0, np.diff(bounds) - 1))]).astype(np.int64)
        out = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[kept].tobytes())])
        return pc.if_else(column.is_null(), pa.scalar(None, pa.string()), out.cast(pa.string()))

    # As many rows at a time as have about CHUNK_BYTES ids.
    sizes = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(sizes)) + 1, [len(sizes)]])
    return pa.concat_arrays([joined(column.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def encode(text: Column, pieces: Pieces) -> Column:
    """The piece ids of each text, as an array of int. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(columns, pieces)

    return ids(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of each array of piece ids. A null array gives null; ids of no text, like marks, give nothing."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return _decoded(column, pieces)

    return text(ids)


def encode_and_decode(text: Column, pieces: Pieces) -> Column:
    """What ``encode`` gives for each text (ids), and what ``decode`` makes of that (text).

    One after the other, the two would keep two workers for each task, each with its own memory.
    """

    @F.arrow_udf("ids array<int>, text string")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded(columns, pieces):
            yield pa.StructArray.from_arrays([ids, _decoded(ids, pieces)], ["ids", "text"])

    return both(text)
