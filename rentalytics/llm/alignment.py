"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Documents are grouped by their full text, so each distinct text is tokenized and aligned once and counts as often
as it occurs. Two tokens are linked where their bytes overlap. A link is looked up corpus-wide by
its pair of ids: texts are handled in blocks, each with a list of its distinct pairs; only these lists are joined with the
corpus counts, and come back to their block, where the counts are summed up for each text.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pretokens import byte_level
from .tables import in_batches, ragged, stored
from .words import Substrings, slices, text_bytes

SLICE = 2 << 20  # bytes of text that share a list of pairs
LOST = 0xFFFFFFFF  # in place of the ids of a text that its tokens don't spell
LOST_IDS = LOST.to_bytes(4, "little")
MEASURES = ("n_a", "n_b", "n_groups", "n_links")
KNOWN_WORDS = 300_000
KNOWN_LINKS = 3_000_000
TOGETHER = 64  # new words that are tokenized as one text, and such texts in one call

_WIDE_SPACE = np.zeros(256, bool)  # last bytes of white space beyond ASCII
_WIDE_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves, others follow from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokens:
    """Ids by a byte-level BPE definition; special strings inside texts are plain text."""

    def __init__(self, definition: str):
        self.tokenizer = byte_level(definition)
        self.tokenizer.encode_special_tokens = True
        letters = _byte_letters()
        entries = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.bytes = [bytes(letters[c] for c in e) if letters.keys() >= set(e) else e.encode() for e in entries]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that begin with a space."""
        return [packed(e.ids, self.bytes, t) for t, e in zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True)]


class PieceTokens:
    """Ids by a sentencepiece model, which puts a space before each text.

    `apart` tells whether no entry of the vocabulary holds a space behind another character, so that merges stay within
    words with the spaces before them.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        entries = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(e[3:-1], 16)]) if self.model.is_byte(i) else e.replace("▁", " ").encode() for i, e in enumerate(entries)]
        self.apart = not any(re.search("[^▁]▁", e) for e in entries)

    def ids(self, spaced: list[str]) -> list[bytes]:
        """The ids of texts from which the model's own first space is not yet taken."""
        return [packed(ids, self.bytes, t) for t, ids in zip(spaced, self.model.encode([t[1:] for t in spaced], num_threads=1), strict=True)]


def packed(ids: list[int], entries: list[bytes], text: str) -> bytes:
    """Ids as 32-bit numbers; LOST alone if their entries don't spell the text."""
    return array("I", ids if b"".join(map(entries.__getitem__, ids)) == text.encode() else [LOST]).tobytes()


class Aligned:
    """Tokens of several texts by both tokenizers, all in one row of bytes, and their links."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, text_ends: np.ndarray):
        self.a, self.b = a, b
        mark = np.zeros(text_ends[-1] + 1, np.uint8)
        mark[ends_a] = 1
        mark[ends_b] |= 2
        mark[text_ends] |= 4
        # Between two neighbouring ends of either kind lies one token of each: one link.
        mark = mark[mark > 0]
        self.is_a, self.is_b, self.is_group = mark & 1 > 0, mark & 2 > 0, mark & 3 == 3
        self.text_end = np.flatnonzero(mark & 4)
        self.links = a[self.earlier(self.is_a)].astype(np.int64) << 32 | b[self.earlier(self.is_b)]
        self.link_text = self.earlier(mark & 4 > 0)

    @staticmethod
    def earlier(ends: np.ndarray) -> np.ndarray:
        """How many of `ends` come before each end."""
        return np.cumsum(ends) - ends

    def measures(self) -> list[np.ndarray]:
        """For each text: tokens by a and by b, groups and links."""
        return [np.diff(np.cumsum(ends)[self.text_end], prepend=0) for ends in (self.is_a, self.is_b, self.is_group, np.ones_like(self.is_a))]

    def groups(self, written: np.ndarray, width: np.ndarray) -> list[bytes]:
        """Each text's groups like `a1,a2|b1;a3|b2,b3;`; `written` and `width` are the ids' digits and their number."""
        group, until = self.earlier(self.is_group), np.flatnonzero(self.is_group)
        n = len(self.a) + len(self.b)
        ids, mark = np.empty(n, np.uint32), np.empty(n, np.uint8)
        # A token of a comes after those of b in earlier groups, one of b after those of a in its own group too.
        before = np.concatenate([[0], np.cumsum(self.is_b)[until]])
        at = np.arange(len(self.a)) + before[group[self.is_a]]
        ids[at], mark[at] = self.a, np.where(self.is_group[self.is_a], ord("|"), ord(","))
        at = np.arange(len(self.b)) + np.cumsum(self.is_a)[until][group[self.is_b]]
        ids[at], mark[at] = self.b, np.where(self.is_group[self.is_b], ord(";"), ord(","))
        text, length = written[ids].view(np.uint8).reshape(n, -1), width[ids]
        text[np.arange(n), length] = mark
        raw = text.tobytes().translate(None, b"\0")
        tokens = (np.cumsum(self.is_a) + np.cumsum(self.is_b))[self.text_end]
        ends = [0, *np.cumsum(length + 1)[tokens - 1].tolist()]
        return [raw[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _after_marks(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is no white space; False too for some rare others."""
    last, second, third = (raw[at - k] for k in (1, 2, 3))
    wide = _WIDE_SPACE[last] & ((second == 0xC2) | (second >= 0x80) & (second <= 0x9A) & (third >= 0xE1) & (third <= 0xE3))
    return (last > 32) & (last != 127) & ~wide


class AlignedWords:
    """The tokens and links of each distinct word with the white space before it, found once and remembered.

    Both tokenizers end a token where a space follows another character, except for spaces at the end of a text. So words of
    texts can be aligned one by one, and new ones are put together to texts, which takes less time.
    """

    def __init__(self, by_a: ByteTokens, by_b: PieceTokens):
        self.by_a, self.by_b = by_a, by_b
        self.length_a, self.length_b = (np.array([len(x) for x in t.bytes]) for t in (by_a, by_b))
        ids = [str(i) for i in range(max(len(self.length_a), len(self.length_b)))]
        self.written, self.width = np.array(ids, f"S{len(ids[-1]) + 1}"), np.array([len(i) for i in ids])
        self.forget()

    def forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.groups: list[bytes] = []
        self.measures = np.zeros((len(MEASURES), 0), np.int64)  # no tokens: a word that these don't spell
        self.links, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _tokens(self, parts: list[list[str]]) -> Iterator[tuple[int, bytes, bytes]]:
        """Words of each part and their ids; a part that its tokens don't spell is tried word by word, and has no ids then."""
        texts = ["".join(words) for words in parts]
        for words, a, b in zip(parts, self.by_a.ids(texts), self.by_b.ids(texts), strict=True):
            if a != LOST_IDS and b != LOST_IDS:
                yield len(words), a, b
            elif len(words) == 1:
                yield 1, b"", b""
            else:
                yield from self._tokens([[w] for w in words])

    def _learn(self, hashes: np.ndarray, words: list[str], closed: np.ndarray) -> None:
        order = np.argsort(~closed, kind="stable")
        words, n = [words[i] for i in order.tolist()], int(closed.sum())
        parts = [words[k : min(k + TOGETHER, n)] for k in range(0, n, TOGETHER)] + [[w] for w in words[n:]]
        found = [x for k in range(0, len(parts), TOGETHER) for x in self._tokens(parts[k : k + TOGETHER])]
        fine = np.repeat([bool(a) for _, a, _ in found], [count for count, *_ in found])
        measures, groups = np.zeros((len(MEASURES), len(words)), np.int64), np.full(len(words), b"", object)
        if fine.any():
            a, b = (np.frombuffer(b"".join([x[k] for x in found]), np.uint32) for k in (1, 2))
            sizes = np.array([len(w.encode()) for w in words])[fine]
            aligned = Aligned(a, b, np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), np.cumsum(sizes))
            measures[:, fine], groups[fine] = aligned.measures(), aligned.groups(self.written, self.width)
            self.links = np.concatenate([self.links, aligned.links])
        place = np.empty(len(words), np.int64)
        place[order] = len(self.groups) + np.arange(len(words))
        self.groups += groups.tolist()
        self.measures = np.concatenate([self.measures, measures], axis=1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(measures[-1])])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.place = np.insert(self.hashes, at, hashes), np.insert(self.place, at, place)

    def words(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of the distinct words of some texts, which of them each word is, and the texts' n+1 offsets into the words.

        Each text begins with a space.
        """
        begins = np.zeros(len(raw) + 1, bool)
        if self.by_b.apart:
            spaces, others = np.flatnonzero(raw == 32), np.concatenate([[-1], np.flatnonzero(raw != 32)])
            begins[spaces[_after_marks(raw, spaces)]] = True
            begins[others[np.searchsorted(others, offsets[1:]) - 1] + 1] = False  # spaces at the end of a text
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        starts, ends = bounds[:-1], bounds[1:]
        hashes, one, word = np.unique(Substrings(raw).hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS or len(self.links) > KNOWN_LINKS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        if not known.all():
            data, new = raw.tobytes(), one[~known]
            closed = _after_marks(raw, ends[new]) & self.by_b.apart
            self._learn(hashes[~known], [data[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)], closed)
        return self.place[np.searchsorted(self.hashes, hashes)], word, np.searchsorted(starts, offsets)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for count[0] numbers, then the same from first[1], and so on."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


ALIGNED = "block long, text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>, times array<int>, pairs array<long>, copies array<long>"


def _align(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = AlignedWords(ByteTokens(shared.value[0]), PieceTokens(shared.value[1]))
        block = TaskContext.get().partitionId() << 32
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for batch in batches:
            kind = batch.column(0).type
            raw, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar("", kind), batch.column(0), pa.scalar(" ", kind)))
            for first, last in slices(offsets, SLICE):
                part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                place, word, bounds = known.words(part, at)
                measures = known.measures[:, place]
                fine = np.flatnonzero(np.logical_and.reduceat(measures[0][word] > 0, bounds[:-1]))
                if not len(fine):
                    continue
                data, n, copies = part.tobytes(), len(fine), batch.column(1)[first:last].to_numpy()[fine]
                keys = [hashlib.sha256(data[a + 1 : b]).digest() for a, b in zip(at[fine].tolist(), at[fine + 1].tolist(), strict=True)]
                sizes = (bounds[1:] - bounds[:-1])[fine]
                word, ends = word[_ranges(bounds[fine], sizes)], np.cumsum(sizes)
                written, to = list(map(known.groups.__getitem__, place[word].tolist())), ends.tolist()
                digests = [hashlib.sha256(b"".join(written[a:b])[:-1]).hexdigest() for a, b in zip([0, *to[:-1]], to, strict=True)]
                sums = [np.add.reduceat(m[word], ends - sizes) for m in measures]
                # Each word once for each text that holds it, then each pair likewise, with the number of its links there.
                held, times = np.unique(np.repeat(np.arange(n), sizes) * len(place) + word, return_counts=True)
                text, word = np.divmod(held, len(place))
                links = measures[-1]
                pairs, pair = np.unique(known.links[_ranges(known.first[place], links)], return_inverse=True)
                each = links[word]
                held = np.repeat(text, each) * len(pairs) + pair[_ranges((np.cumsum(links) - links)[word], each)]
                order = np.argsort(held)
                held, starts = held[order], np.flatnonzero(np.diff(held[order], prepend=-1))
                times = np.add.reduceat(np.repeat(times, each)[order], starts)
                text, pair = np.divmod(held[starts], len(pairs))
                weights = np.zeros(len(pairs), np.int64)
                np.add.at(weights, pair, copies[text])
                used = weights > 0  # pairs of texts without tokens are not
                pairs, weights, pair = pairs[used], weights[used], (np.cumsum(used) - 1)[pair]
                bounds = np.searchsorted(text, np.arange(n + 1))
                block += 1
                blocks = pa.array(np.full(n, block))
                columns = [blocks, pa.array(keys, pa.binary()), *map(pa.array, sums), pa.array(digests), ragged(pair.astype(np.int32), bounds), ragged(times.astype(np.int32), bounds)]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], names)
                yield pa.RecordBatch.from_arrays([blocks[:1], *[pa.nulls(1, c.type) for c in columns[1:]], ragged(pairs, np.array([0, len(pairs)])), ragged(weights, np.array([0, len(pairs)]))], names)

    return run


COUNTED = "text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"


def _look_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over each text's links, from the corpus counts of its block's pairs."""
    place = counts.column("place").to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = counts.column("count").to_numpy(), counts.column("is_best").to_numpy()
    links, times = (texts.column(c).combine_chunks() for c in ("links", "times"))
    link, times, starts = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), np.cumsum([0, *links.value_lengths().to_numpy()[:-1]])
    out = texts.select(["text_key", *MEASURES, "groups_sha256"])
    for name, values in (("n_best", best), ("count_sum", count)):
        out = out.append_column(name, pa.array(np.add.reduceat(values[link] * times, starts)) if len(texts) else pa.array([], pa.int64()))
    return out


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, one row for each row of `docs`.

    `byte_tokenizer` is the path of a byte-level BPE definition (a), `piece_model` that of a sentencepiece model (b). Both read the
    text with a space before it. Returns doc_id and, for its text: n_a and n_b tokens; n_groups, the runs between
    places where tokens of both end; n_links, the pairs of tokens that share bytes; n_best, those links whose pair is in
    as many documents as any other pair of the same a token; count_sum, the number of documents with the pair,
    summed over the links; groups_sha256, the digest of the groups written like `a1,a2|b1;a3|b2,b3`.
    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have zeros and an empty
    digest, and count for no pair. Repeated rows each count as a document; other columns are ignored.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))  # as large as the two files
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(in_batches(texts).mapInArrow(_align(shared), ALIGNED), "aligned")
    listed = aligned.filter("pairs is not null").select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "copies")).alias("place", "held"))
    listed = listed.select("of_block", "place", F.col("held.pairs").alias("pair"), F.col("held.copies").alias("copies"))
    counts = stored(listed.groupBy("pair").agg(F.sum("copies").alias("count")), "pairs").withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("is_best"))
    back = listed.join(counts, "pair").select("of_block", "place", "count", "is_best")
    rows = aligned.filter("text_key is not null").select("block", "text_key", *MEASURES, "groups_sha256", "links", "times")
    summed = rows.groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(_look_up, COUNTED)
    keyed = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_key")).join(summed, "text_key", "left")
    return keyed.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (*MEASURES, "n_best", "count_sum")], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
