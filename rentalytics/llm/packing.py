"""Packing tokenized documents into training sequences by bin completion.

Documents are cut into pieces of at most `capacity` tokens. A sequence starts with the largest
piece left and is completed by the pieces that waste least room: fillings are searched by branch and bound, beginning with
the best-fit one; branches that can't waste less, or whose fillings are dominated, are cut. Where plain best fit needs fewer
sequences for all pieces together, its solution is kept.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, product
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_batches
from .words import slices, text_bytes, word_hashes, word_spans

CAPACITY = 4096
END = 1
GROUP = 50_000  # pieces that one task packs together
STEPS = 1000  # branches searched for one sequence at most; the best filling found is taken
KNOWN_WORDS = 500_000
AT_ONCE = 8192  # words tokenized in one call, as its results take far more memory than their ids
PAIRS = " ".join(map("".join, product(ascii_letters, repeat=2)))
SLICE = 1 << 19  # bytes of text whose new words are learned together


_LETTER = np.zeros(256, bool)
_LETTER[np.r_[65:91, 97:123]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = ~_LETTER[33:127]
_MARK[ord("|")] = False  # part of the tokenizers' special words, such as <|endoftext|>


class WordTokens:
    """Token ids of texts by a tokenizer that never joins letters with what follows them.

    Each distinct word, and each run of marks behind one, is tokenized once and remembered. Words of plain
    letters go straight to the merges if the tokenizer only makes them small, as it then does with all pairs of letters.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        small, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.direct = bool(small and split) and [w for w, _ in split.pre_tokenize_str(small.normalize_str(PAIRS))] == PAIRS.lower().split()
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)  # of each known word in `first`
        self.ids = np.array([END], np.uint32)
        self.first = np.array([0, 1], np.int64)  # entry 0 is the end of a text

    def _tokens(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letter_tokens(self, words: list[str]) -> list[list[int]]:
        merged = self.tokenizer.model.tokenize
        return [[token.id for token in merged(w.lower())] for w in words]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([self.direct and w.isascii() and w.isalpha() for w in words])
        ids, sizes, order = [self.ids], [], []
        for some, tokens in ((np.flatnonzero(plain), self._letter_tokens), (np.flatnonzero(~plain), self._tokens)):
            for k in range(0, len(some), AT_ONCE):
                found = tokens([words[i] for i in some[k : k + AT_ONCE].tolist()])
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
                sizes += map(len, found)
            order.append(some)
        self.ids = np.concatenate(ids)
        place = np.empty(len(words), np.int64)
        place[np.concatenate(order)] = len(self.first) - 1 + np.arange(len(words))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        at = np.searchsorted(self.words, hashes)
        self.words, self.place = np.insert(self.words, at, hashes), np.insert(self.place, at, place)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, ids and offsets for each slice of the texts; every text ends with END."""
        raw, offsets = text_bytes(column)
        for first, last in slices(offsets, SLICE):
            part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            marks = np.zeros(len(part), bool)
            marks[1:] = _LETTER[part[:-1]] & _MARK[part[1:]]
            starts, ends, bounds = word_spans(part, at, marks)
            hashes, one, word = np.unique(word_hashes(part, starts, ends), return_index=True, return_inverse=True)
            if len(self.words) > KNOWN_WORDS:
                self.forget()
            place = np.searchsorted(self.words, hashes)
            known = place < len(self.words)
            known[known] = self.words[place[known]] == hashes[known]
            if not known.all():
                data = part.tobytes()
                self._learn(hashes[~known], [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[one[~known]].tolist(), ends[one[~known]].tolist(), strict=True)])
            entry = np.insert(self.place[np.searchsorted(self.words, hashes)][word], bounds[1:], 0) if len(word) else np.zeros(last - first, np.int64)
            count = self.first[entry + 1] - self.first[entry]
            total = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(self.first[entry] - total[:-1], count) + np.arange(total[-1])]
            yield first, ids, total[bounds + np.arange(len(bounds))]


def reachable(values: list[int], capacity: int) -> dict[int, int]:
    """For each size, the sums up to `capacity` that it and smaller ones can make, as the bits of a number.

    Each size may be used any number of times, so a sum that is missing can't be made from the pieces either.
    """
    sums, within, upto = 1, (1 << capacity + 1) - 1, {0: 1}
    for size in values:
        step = size
        while step <= capacity:
            sums |= sums << step & within
            step *= 2
        upto[size] = sums
    return upto


def best_filling(values: list[int], left: dict[int, int], room: int, upto: dict[int, int], steps: int = STEPS) -> list[int]:
    """The sizes that fill `room` with the least waste, from `values` (ascending), `left` of each.

    Branches take the largest size that fits or leave it out; the first filling so found is the best-fit one. A branch goes
    when its waste bound, what even unlimited pieces of its sizes can't fill, is no better than the best filling. It also
    goes when all its fillings are dominated: if a size was left out and a smaller one taken, the waste must be
    less than their difference, else exchanging the two would fill the room better. The result is the optimum
    unless the search ends after `steps` branches.
    """
    best, waste = [], room + 1
    # Each branch: free room, sizes chosen, place in `values` up to which sizes may follow, waste allowed, size left out last.
    branches = [(room, [], len(values), room, 0)]
    while branches and waste and steps:
        room, chosen, top, allowed, without = branches.pop()
        steps -= 1
        sums = upto[values[top - 1] if top else 0] & (1 << room + 1) - 1
        if room + 1 - sums.bit_length() > min(allowed, waste - 1):
            continue
        k = bisect_right(values, room, 0, top) - 1
        while k >= 0 and left[values[k]] <= chosen.count(values[k]):
            k -= 1
        if k < 0:
            if room <= min(allowed, waste - 1):
                best, waste = chosen, room
            continue
        size = values[k]
        branches.append((room, chosen, k, min(allowed, size - 1), size))
        branches.append((room - size, [*chosen, size], k + 1, min(allowed, without - size - 1) if without else allowed, 0))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed from large to small where the least room stays."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    n, rooms, waiting = 0, 0, [[] for _ in range(capacity + 1)]  # a bit of `rooms` for each room that some sequence has
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            place = waiting[room].pop()
            rooms ^= (not waiting[room]) << room
        else:
            place, room, n = n, capacity, n + 1
        sequence[piece], offset[piece] = place, capacity - room
        waiting[room - size].append(place)
        rooms |= 1 << room - size
    return sequence, offset


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece: by completion, or by best fit if that takes fewer sequences."""
    found = complete(sizes, capacity)
    if found[0].max(initial=-1) + 1 > -(-sizes.sum() // capacity):
        found = min(found, best_fit(sizes, capacity), key=lambda way: way[0].max())
    return found


def complete(sizes: np.ndarray, capacity: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, each sequence being filled as well as the search finds."""
    order = np.argsort(sizes, kind="stable")
    values, counts = np.unique(sizes, return_counts=True)
    waiting = {v: order[a : a + c].tolist() for v, a, c in zip(values.tolist(), (np.cumsum(counts) - counts).tolist(), counts.tolist(), strict=True)}
    left, values = dict(zip(values.tolist(), counts.tolist(), strict=True)), values.tolist()
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    n, known = 0, 0
    while values:
        if 2 * len(values) <= known or not known:  # many sizes are used up: the bounds can be closer
            upto, known = reachable(values, capacity), len(values)
        largest = values[-1]
        left[largest] -= 1
        best = best_filling(values, left, capacity - largest, upto, steps)
        at = 0
        left[largest] += 1
        for size in (largest, *best):
            piece = waiting[size].pop()
            sequence[piece], offset[piece] = n, at
            at += size
            left[size] -= 1
            if not left[size]:
                values.pop(bisect_right(values, size) - 1)
        n += 1
    return sequence, offset


def _pieces(definition, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(definition.value)
        for batch in batches:
            for first, ids, bounds in tokens.encode(batch.column(1)):
                length = np.diff(bounds)
                pieces = -(-length // capacity)
                row = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                size = np.minimum(length[row] - start, capacity)
                data = ids.astype("<u4").tobytes()
                at = (bounds[row] + start).tolist()
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at, size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _packed(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held, n = TaskContext.get().partitionId() << 32, [], 0

        def placed() -> pa.Table:
            nonlocal base
            table = pa.Table.from_batches(held)
            sequence, offset = pack(table.column("length").to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(base + sequence)).append_column("offset", pa.array(offset))
            base += int(sequence.max()) + 1
            return table

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= 2 * GROUP:
                yield from placed().to_batches()
                held, n = [], 0
        if n:
            yield from placed().to_batches()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all documents in sequences of at most `capacity` tokens.

    `tokenizer` is the path of a tokenizer definition (JSON) that never joins letters with the white space or marks
    behind them. A document's tokens end with END; a null or empty text has this one only. Documents longer than
    `capacity` are cut into full pieces and a rest. Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, one row for each piece. Repeated rows are placed as often as they
    occur; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = in_batches(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(_pieces(definition, capacity), schema)
    groups = max(1, -(-docs.count() // GROUP))
    return pieces.repartition(groups, "doc_id", "piece", "ids_crc32").mapInArrow(_packed(capacity), f"{schema}, sequence_id long, offset long")
