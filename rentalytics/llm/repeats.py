"""Long strings that occur more than once in a corpus, found by sampled suffixes, and their removal.

Suffix arrays built from a difference cover sort only a sample of the suffixes, chosen so that
any two positions have sample positions at one equal distance; all others follow from the
sampled ones. Here only prefixes of `length` bytes matter, so the cover is chosen by content:
each string of `length` bytes is represented by its sample, the position in it whose next
ANCHOR bytes have the smallest hash. Equal strings have their samples at equal distances, and
neighbouring strings share theirs, which leaves about one sample in 180 bytes.

1. Each sample is named by its anchor, and the strings that it represents by one name for
   their joint bytes (its context).
2. Samples with a context seen twice stand for repeated strings only. Samples whose anchor
   occurs once stand for strings that occur once.
3. For the rest, one sample of each context is merged with those of the same anchor: their
   strings are ordered by distance to the sample and content, and neighbours compared.

The same search finds repeated runs of words, on texts written as one code of fixed size for each word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import in_batches, stored, whole_groups
from .words import SLICE_BYTES, Substrings, mix, separated, slices, text_bytes, word_hashes, word_spans

ANCHOR = 32
WORD_ANCHOR = 8
CODE = 4  # bytes of a word's code
UNSPACED = 20  # words in a string of 400 bytes at most where spaces don't part its words
MOST_CONTEXTS = 20_000  # contexts of one anchor that one task merges; more are spread by string
STRINGS = 500_000  # strings that a task compares at a time
_PLACE = np.uint64((1 << 24) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _parts(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """First row, end row, first byte, end byte; long texts in parts that overlap by length - 1."""
    for first, last in slices(offsets):
        start, end = int(offsets[first]), int(offsets[last])
        while last == first + 1 and end - start > 2 * SLICE_BYTES:
            yield first, last, start, start + SLICE_BYTES + length - 1
            start += SLICE_BYTES
        yield first, last, start, end


def _symbols(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of `size` bytes (1 or CODE) in all texts, and the texts' n+1 offsets into them."""
    raw, offsets = text_bytes(texts)
    return (raw, offsets) if size == 1 else (np.ascontiguousarray(raw).view(np.uint32), offsets // size)


SAMPLES = "anchor long, context long, row long, start long, ahead int, strings int, seen int"


def _settled(key: np.ndarray, anchor: np.ndarray, context: np.ndarray, text: np.ndarray, start: np.ndarray, ahead: np.ndarray, strings: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """One sample of each context among some texts, and the spans of those seen twice among them.

    Spans have no context and are joined where they touch, so that a passage that very many texts share
    costs one row for each text, and its samples one row for each task batch.
    """
    _, one, which, seen = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(seen[which] > 1)
    first, end = start[twice], start[twice] + strings[twice]
    new = np.flatnonzero(np.concatenate([[True], (text[twice][1:] != text[twice][:-1]) | (first[1:] > end[:-1] + length - 1)])) if len(twice) else twice
    spans = key[text[twice[new]]], first[new], end[np.append(new, len(twice))[1:] - 1] - first[new]
    samples = anchor[one], context[one], key[text[one]], start[one], ahead[one].astype(np.int32), strings[one].astype(np.int32), np.minimum(seen, 2).astype(np.int32)
    names, none = [field.split()[0] for field in SAMPLES.split(", ")], len(new)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in samples], names)
    yield pa.RecordBatch.from_arrays([pa.nulls(none, pa.int64()), pa.nulls(none, pa.int64()), *(pa.array(x) for x in spans[:2]), pa.nulls(none, pa.int32()), pa.array(spans[2].astype(np.int32)), pa.nulls(none, pa.int32())], names)


def _samples(length: int, size: int, most_words: int | None):
    longest = ANCHOR if size == 1 else WORD_ANCHOR
    width = length - longest + 1 if length > longest else 1
    anchor_bytes = min(longest, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy()
            raw, offsets = _symbols(batch.column(1), size)
            found = []
            for first, last, start, end in _parts(offsets, length):
                bounds = np.clip(offsets[first : last + 1], start, end) - start
                whole = np.zeros(end - start + 1, bool)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    whole[a : max(a, b - length + 1)] = True
                string = np.flatnonzero(whole)
                if most_words is not None:
                    string = string[separated(raw[start:end], string, length) <= most_words]
                if not len(string):
                    continue
                parts = Substrings(raw[start:end])
                anchors = parts.hashes(slice(0, end - start - anchor_bytes + 1), slice(anchor_bytes, None))
                ranked = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
                sample = (_sliding_min(ranked, width) & _PLACE).astype(np.int64)[string]
                new = np.flatnonzero(np.concatenate([[True], (sample[1:] != sample[:-1]) | (string[1:] != string[:-1] + 1)]))
                one, count, sample = string[new], np.diff(np.append(new, len(string))), sample[new]
                context = mix(parts.hashes(one, one + count + length - 1) ^ mix((sample - one).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)))
                text = first + np.searchsorted(bounds, one, "right") - 1
                found.append((anchors[sample].view(np.int64), context.view(np.int64), text, one + start - offsets[text], sample - one, count))
            if found:
                yield from _settled(key, *map(np.concatenate, zip(*found, strict=True)), length)

    return run


def _strings(table: pa.Table, length: int, size: int, nearest: int, furthest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of each context whose distance to their sample is from `nearest` to less than `furthest`.

    Returns the context's row, the string's place there, and a hash of content, distance and anchor.
    """
    strings, ahead = (table.column(k).to_numpy().astype(np.int64) for k in ("strings", "ahead"))
    low, high = np.clip(ahead - furthest + 1, 0, strings), np.clip(ahead - nearest + 1, 0, strings)
    row = np.repeat(np.arange(len(low), dtype=np.int32), high - low)
    place = (np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)).astype(np.int32)
    anchor = table.column("anchor").to_numpy().view(np.uint64)
    found = []
    for first in range(0, table.num_rows, 500):  # hashing takes much more room than its result
        raw, offsets = _symbols(table.column("bytes").slice(first, 500).combine_chunks(), size)
        own = slice(*np.searchsorted(row, [first, first + 500]))
        at = offsets[row[own] - first] + place[own]
        with np.errstate(over="ignore"):
            distance = mix(anchor[row[own]] + (ahead[row[own]] - place[own]).astype(np.uint64))
        found.append(mix(Substrings(raw).hashes(at, at + length) ^ distance))
    return row, place, np.concatenate(found)


def _lots(table: pa.Table, length: int) -> Iterator[tuple[pa.Table, int, int]]:
    """Parts of a table of whole groups with about STRINGS strings: some groups, or of a large group some distances."""
    anchor = table.column("anchor").to_numpy()
    cuts = np.append(np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])), len(anchor))
    total = np.concatenate([[0], np.cumsum(table.column("strings").to_numpy(), dtype=np.int64)])[cuts]
    first = 0
    while first < len(cuts) - 1:
        last = max(first + 1, int(np.searchsorted(total, total[first] + STRINGS, "right")) - 1)
        step = max(1, int(length * STRINGS / max(total[last] - total[first], STRINGS)))
        for nearest in range(0, length, step):
            yield table.slice(cuts[first], cuts[last] - cuts[first]), nearest, nearest + step
        first = last


def _merged(length: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot, nearest, furthest in (x for table in whole_groups(batches, "anchor") for x in _lots(table, length)):
            row, place, string = _strings(lot, length, size, nearest, furthest)
            order = np.argsort(string, kind="stable")
            same = order[1:][string[order[1:]] == string[order[:-1]]], order[:-1][string[order[1:]] == string[order[:-1]]]
            twice = np.zeros(len(row), bool)
            for rows in same:
                twice[rows] = True
            twice &= (lot.column("copies").to_numpy() == 1)[row]  # other contexts are known to be repeated
            at = np.flatnonzero(twice)
            new = np.flatnonzero(np.concatenate([[True], (row[at][1:] != row[at][:-1]) | (at[1:] != at[:-1] + 1)])) if len(at) else at
            one = at[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lot.column("row").to_numpy()[row[one]]), pa.array(lot.column("start").to_numpy()[row[one]] + place[one]), pa.array(np.diff(np.append(new, len(at))) + length - 1)],
                ["row", "start", "bytes"],
            )

    return run


def _spread(length: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                table = pa.Table.from_batches([batch.slice(at, 1000)])
                row, place, string = _strings(table, length, size, 0, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(string.view(np.int64)), pa.array(table.column("row").to_numpy()[row]), pa.array(table.column("start").to_numpy()[row] + place), pa.array(table.column("copies").to_numpy()[row])],
                    ["string", "row", "start", "copies"],
                )

    return run


def repeated_spans(texts: DataFrame, length: int, most_contexts: int = MOST_CONTEXTS, size: int = 1, most_words: int | None = None) -> DataFrame:
    """Byte spans (row, start, bytes) covered by strings of `length` bytes that start elsewhere too.

    `texts` has the columns row (long) and text; rows with the same `row` must have the same text.
    If `size` is CODE, texts are codes of words, and all lengths and places count words. With
    `most_words`, only strings that white space parts into so many words at most are looked at.
    """
    samples = stored(texts.select("row", "text").mapInArrow(_samples(length, size, most_words), SAMPLES), "samples")
    settled, samples = samples.filter("context is null"), samples.filter("context is not null")
    contexts = samples.groupBy("anchor", "context").agg(F.sum("seen").alias("copies"), F.min(F.struct("row", "start", "ahead", "strings")).alias("one"))
    contexts = stored(contexts, "contexts")
    copied = samples.join(contexts.filter("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
    found = copied.union(settled).select("row", "start", (F.col("strings") + length - 1).cast("long").alias("bytes"))
    anchors = stored(contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).filter("contexts > 1"), "anchors")
    mixed = contexts.join(anchors, "anchor").select("anchor", "contexts", "copies", "one.*")
    # Bytes, not characters: the text is cut as binary, and before the rows are shuffled again.
    cut = F.expr(f"substring(cast(text as binary), cast({size} * start + 1 as int), {size} * (strings + {length - 1}))")
    mixed = mixed.join(texts.select("row", "text"), "row").select("anchor", "contexts", "copies", "row", "start", "ahead", "strings", cut.alias("bytes"))
    few = mixed.filter(F.col("contexts") <= most_contexts).repartition("anchor").sortWithinPartitions("anchor")
    found = found.union(few.mapInArrow(_merged(length, size), "row long, start long, bytes long"))
    if anchors.filter(F.col("contexts") > most_contexts).limit(1).count():
        strings = mixed.filter(F.col("contexts") > most_contexts).mapInArrow(_spread(length, size), "string long, row long, start long, copies long")
        twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1")
        found = found.union(strings.join(twice, "string", "left_semi").select("row", "start", F.lit(length).cast("long")))
    return found


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        kept, left, removed, runs = [], [], [], []
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            own, gone = spans[k].values, np.zeros(b - a + 1, np.int32)
            if own is None or not len(own):
                kept.append(raw[a:b].tobytes())
                left.append(kept[-1])
                removed.append(0)
                runs.append(0)
                continue
            start, end = own.field(0).to_numpy(), own.field(0).to_numpy() + own.field(1).to_numpy()
            worded = own.field(2).to_numpy(zero_copy_only=False)
            if worded.any():
                starts, ends, _ = word_spans(raw[a:b], np.array([0, b - a]))
                start, end = (np.concatenate([x[~worded], y]) for x, y in ((start, starts[start[worded]]), (end, ends[end[worded] - 1])))
            np.add.at(gone, start, 1)
            np.add.at(gone, end, -1)
            cut = np.cumsum(gone)[:-1] > 0
            kept.append(raw[a:b][~cut].tobytes())
            character = np.cumsum((raw[a:b] & 0xC0) != 0x80, dtype=np.int32)
            touched = np.zeros(b - a + 1, bool)
            touched[character[cut]] = True
            left.append(raw[a:b][~touched[character]].tobytes())
            removed.append(int(cut.sum()))
            runs.append(int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum()))
        names = [n for n in batch.schema.names if n not in ("text", "spans")]
        new = [pa.array([*np.diff(offsets)], pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()), pa.array(left, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *new], [*names, "n_bytes", "n_removed", "n_spans", "kept", "text"])


def _keyed(docs: DataFrame, carry: str | None) -> DataFrame:
    carried = [F.col(carry).alias("carried")] if carry else []
    texts = in_batches(docs).select("doc_id", *carried, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.withColumn("row", F.xxhash64("doc_id", "text"))


def _without(texts: DataFrame, spans: DataFrame, carry: str | None) -> DataFrame:
    """`texts` less their `spans` (row, start, bytes, worded: whether start and bytes count words)."""
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "bytes", "worded")).alias("spans"))
    joined = texts.join(spans, "row", "left").drop("row")
    schema = joined.drop("text", "spans").schema
    for name, kind in (("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType()), ("text", T.StringType())):
        schema = schema.add(name, kind)
    left = joined.mapInArrow(_removed, schema)
    return left.withColumnRenamed("carried", carry) if carry else left


def remove_repeats(docs: DataFrame, length: int = 400, most_contexts: int = MOST_CONTEXTS, carry: str | None = None) -> DataFrame:
    """`docs` without every byte that lies in a string of `length` bytes starting anywhere else too.

    Texts are taken as UTF-8 bytes (null as empty) and strings never cross texts. Every occurrence
    goes, the first too, overlapping ones as well, judged on the texts as they came. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (binary: what is left,
    which may start or end inside a character) and text (the same without characters that lost a byte). One row for each row given, repeated rows and
    repeated doc_ids included. Other columns are ignored, but for `carry`, which is handed on.
    """
    texts = _keyed(docs, carry)
    return _without(texts, repeated_spans(texts, length, most_contexts).withColumn("worded", F.lit(False)), carry)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = text_bytes(batch.column(1))
        for first, last in slices(offsets):
            part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            starts, ends, words = word_spans(part, at)
            codes = (word_hashes(part, starts, ends) >> np.uint64(32)).astype(np.uint32).tobytes()
            rows = [codes[CODE * a : CODE * b] for a, b in itertools.pairwise(words.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(rows, pa.binary())], ["row", "text"])


def remove_passages(docs: DataFrame, words: int = 51, most_contexts: int = MOST_CONTEXTS, carry: str | None = None) -> DataFrame:
    """`docs` without every passage of `words` words or more that occurs anywhere else too.

    Words are parted by white space and compared without regard to the case of A-Z; shorter passages stay.
    Where spaces don't part the words, as in Chinese or encoded data, repeated strings of 400
    bytes go instead. Otherwise, and in what it returns, like `remove_repeats`.
    """
    texts = _keyed(docs, carry)
    passages = repeated_spans(texts.select("row", "text").mapInArrow(_coded, "row long, text binary"), words, most_contexts, CODE)
    unspaced = repeated_spans(texts, 400, most_contexts, most_words=UNSPACED)
    return _without(texts, passages.withColumn("worded", F.lit(True)).union(unspaced.withColumn("worded", F.lit(False))), carry)
