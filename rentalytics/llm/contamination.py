"""Benchmark passages in a corpus, found by spaced seeds, so that changed words do not hide them.

A seed hashes some words of a short window and skips the others by a fixed mask; a changed word
at a skipped place does no harm. Seeds of the corpus that no benchmark item has are dropped while it
is read, by a bit filter of fixed size. The rest are joined with the items' seeds, and
each hit is verified: laid side by side, a stretch of both texts must agree in most words. An item
shorter than the masks has one seed, of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_batches, stored
from .words import mix, slices, text_bytes, word_hashes, word_spans

MASKS = ("11011011", "1101001101", "10110100011")
WHOLE = tuple("1" * n for n in range(1, min(map(len, MASKS))))  # for items with as many words
STRETCH = 16  # words that are compared at least, or the whole item if it is shorter
SHARE = 0.8
REACH = 48  # words kept around hits for the comparison
FILTER_BITS = 27


def seeds(words: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all windows of `mask` that lie within a text."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.full(n, int(mask, 2), np.uint64)
    for k, taken in enumerate(mask):
        if taken == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    inside = np.ones(len(words) + 1, bool)
    ends = offsets[1:][offsets[1:] > 0]
    for k in range(1, len(mask)):
        inside[np.maximum(ends - k, 0)] = False
    at = np.flatnonzero(inside[:n])
    return at, mix(out[at])


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    raw, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, words = word_spans(part, at)
        yield first, word_hashes(part, starts, ends), words


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, offsets in _texts(batch.column(1)):
            for mask in (*MASKS, *WHOLE):
                at, seed = seeds(words, offsets, mask)
                row = np.searchsorted(offsets, at, "right") - 1
                if mask in WHOLE:
                    at, seed, row = (x[np.diff(offsets)[row] == len(mask)] for x in (at, seed, row))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + row)), pa.array((at - offsets[row]).astype(np.int32)), pa.array(seed.view(np.int64)), pa.array([mask] * len(at), pa.string())], ["item", "item_at", "seed", "mask"])


def _bit(seed: np.ndarray) -> np.ndarray:
    return (seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """One bit for each possible value of a seed's first FILTER_BITS bits, as bytes (16 MB)."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    pages = item_seeds.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page, bits in pages.toPandas().itertuples(index=False):
        out[(page - 1) * 4096 : page * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _regions(bits, masks: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, offsets in _texts(batch.column(1)):
                found = []
                for mask in masks:
                    at, seed = seeds(words, offsets, mask)
                    bit = _bit(seed)
                    hit = (bits.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    found.append((at[hit], seed[hit]))
                at, seed = (np.concatenate(x) for x in zip(*found, strict=True))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                row = np.searchsorted(offsets, at, "right") - 1
                new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > REACH) | (np.diff(row) > 0)]))
                end = np.append(new[1:], len(at))
                start = np.maximum(at[new] - REACH, offsets[row[new]])
                stop = np.minimum(at[end - 1] + REACH, offsets[row[new] + 1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row[new])),
                        pa.array((start - offsets[row[new]]).astype(np.int64)),
                        pa.array([words[a:b].view(np.int64) for a, b in zip(start, stop, strict=True)], pa.list_(pa.int64())),
                        pa.array([[{"at": int(p), "seed": int(s)} for p, s in zip(at[a:b] - x, seed[a:b].view(np.int64), strict=True)] for a, b, x in zip(new, end, start, strict=True)], pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))),
                    ],
                    ["doc_id", "start", "words", "hits"],
                )

    return run


def _agreeing(stretch: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for shift, doc, item in zip(batch.column("shift").to_pylist(), batch.column("words"), batch.column("item_words"), strict=True):
                doc, item = doc.values.to_numpy(), item.values.to_numpy()
                a, b = max(0, shift), min(len(doc), shift + len(item))
                same = np.concatenate([[0], np.cumsum(doc[a:b] == item[a - shift : b - shift])])
                need = min(stretch, len(item))
                windows = same[need:] - same[:-need] if len(same) > need else np.zeros(1, int)
                sizes.append(int(same[-1]) if windows.max() >= share * need else 0)
            found = batch.select(["doc_id", "item"]).append_column("n_words", pa.array(sizes, pa.int64()))
            yield found.filter(pa.array([s > 0 for s in sizes], pa.bool_()))

    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, offsets in _texts(batch.column(1)):
            rows = [words[a:b].view(np.int64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(rows, pa.list_(pa.int64()))], ["item", "item_words"])


def contaminated(docs: DataFrame, benchmark: DataFrame, stretch: int = STRETCH, share: float = SHARE) -> DataFrame:
    """Documents that hold a passage of a benchmark item: doc_id, items (their item_ids), n_words.

    A passage counts if, laid side by side, `stretch` words in a row (or the whole item, if shorter)
    agree in `share` of their places. `n_words` is the largest number of agreeing words.
    Items with fewer words than the shortest mask (8) must occur word for word; null and empty
    texts match nothing. Repeated rows and ids count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    kind, own = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.col("text").cast("string"))
    item_seeds = items.mapInArrow(_item_seeds, f"item {own}, item_at int, seed long, mask string").distinct()
    whole = [r.mask for r in item_seeds.filter(F.col("mask").isin(*WHOLE)).select("mask").distinct().collect()]
    bits = spark.sparkContext.broadcast(seed_filter(item_seeds))
    regions = in_batches(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(_regions(bits, (*MASKS, *whole)), f"doc_id {kind}, start long, words array<long>, hits array<struct<at:int,seed:long>>")
    regions = stored(regions.withColumn("region", F.xxhash64("doc_id", "start", "words")), "regions")
    hits = regions.select("region", F.explode("hits").alias("hit")).select("region", "hit.*")
    hits = hits.join(item_seeds, "seed").select("region", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    laid = hits.join(regions.select("region", "doc_id", "words"), "region").join(items.mapInArrow(_hashed, f"item {own}, item_words array<long>"), "item")
    found = laid.select("doc_id", "item", "shift", "words", "item_words").mapInArrow(_agreeing(stretch, share), f"doc_id {kind}, item {own}, n_words long")
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("n_words").alias("n_words"))
