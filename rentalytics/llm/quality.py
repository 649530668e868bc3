"""Text quality by pairwise ranking (Bradley-Terry), thresholded at a quantile of the scores.

Each text has an ability, a weighted sum of features. For a pair of a preferred and a rejected
text, the chance that the first wins is the logistic function of the difference of their
abilities; the weights maximise that chance over preference pairs, which only needs feature
differences. The cut is the ability that best parts both kinds by their score quantiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_batches, stored, whole_groups
from .words import distinct_per_text, slices, text_bytes, word_hashes, word_spans

CUT_SCORE = 0.3
BLOCK = 4096  # labelled texts that are compared with each other
RARE = 32
TURNS = 8
SLICE = 2048  # rows whose expanded features are in memory at once
FEATURES = 14
_LETTERS = np.r_[65:91, 97:123]
#: Features are shares of bytes: capitals, digits, space, line ends, common marks, each rarer sign, bytes beyond ASCII
_CLASSES = np.zeros((256, 9))
_CLASSES[65:91, 0] = 1
_CLASSES[48:58, 1] = 1
_CLASSES[32, 2] = 1
_CLASSES[10, 3] = 1
_CLASSES[[ord(c) for c in ".,;:'\"-?()"], 4] = 1
_CLASSES[[ord(c) for c in "!#$%&*@^~+=`"], 5] = 1
_CLASSES[[ord(c) for c in "|<>{}[]\\/_"], 6] = 1
_CLASSES[128:, 7] = 1
_CLASSES[_LETTERS, 8] = 1


def features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; an empty text has zeros."""
    raw, offsets = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES))
    for first, last in slices(offsets):
        part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, words = word_spans(part, at)
        hashes = word_hashes(part, starts, ends)
        lengths = np.concatenate([[0], np.cumsum(ends - starts)])
        _, distinct = distinct_per_text(hashes, words)
        pairs = hashes.copy()
        pairs[:-1] ^= hashes[1:] << np.uint64(1)
        _, distinct_pairs = distinct_per_text(pairs, words)
        n_words, n_bytes = np.maximum(np.diff(words), 1), np.maximum(np.diff(at), 1)
        counts = np.stack([np.bincount(part[a:b], minlength=256) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)])
        own = out[first:last]
        own[:, :9] = np.sqrt(counts @ _CLASSES / n_bytes[:, None])
        own[:, 9] = np.diff(distinct) / n_words
        own[:, 10] = np.diff(distinct_pairs) / n_words
        own[:, 11] = (lengths[words[1:]] - lengths[words[:-1]]) / n_words / 10
        own[:, 12] = np.log1p(np.diff(words)) / 10
        own[:, 13] = np.sqrt((counts[:, 33:48].max(axis=1) + counts[:, 58:65].max(axis=1)) / n_bytes)
    return out


@dataclass
class Ranking:
    """A fitted ranking: ability = weights . (expanded features - mean) / scale."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def abilities(self, rows: np.ndarray) -> np.ndarray:
        return (expanded(rows) - self.mean) / self.scale @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; CUT_SCORE at the cut."""
        shift = np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.abilities(rows) - self.cut + shift, -30, 30)))


def expanded(rows: np.ndarray) -> np.ndarray:
    """The features, their squares and products, so that middle values can be best."""
    i, j = np.triu_indices(rows.shape[1])
    return np.concatenate([rows, rows[:, i] * rows[:, j]], axis=1)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of the vectors that `measure` gives for the batches of `rows`; each task sends one of `size` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                total += measure(batch.slice(first, SLICE))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    return sum((np.frombuffer(r.total) for r in rows.mapInArrow(run, "total binary").collect()), np.zeros(size))


def _blocks(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """The features of `rows` (doc_id, x, good), dealt by hash to blocks of about BLOCK texts: one row (good, bad) for each.

    A kind with fewer than RARE texts for each block goes to several, so that every block has texts to compare its own with.
    """
    blocks = -(-(good + bad) // BLOCK)
    copies = F.when(F.col("good"), min(blocks, -(-RARE * blocks // good))).otherwise(min(blocks, -(-RARE * blocks // bad)))
    dealt = rows.withColumn("copies", copies.cast("long")).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id") + F.floor(F.col("copy") * blocks / F.col("copies")), F.lit(blocks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "block"):
            for key in np.unique(block["block"].to_numpy()):
                own = block.filter(pa.array(block["block"].to_numpy() == key))
                x, kind = _matrix(own["x"].combine_chunks()), own["good"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([x[kind].tobytes()]), pa.array([x[~kind].tobytes()])], ["good", "bad"])

    dealt = dealt.repartition("block").sortWithinPartitions("block", "doc_id")
    return dealt.select("block", "x", "good").mapInArrow(run, "good binary, bad binary")


def fit(rows: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Learn from all `rows` (doc_id, x: features, good). Without both kinds every text passes.

    Each text is compared with up to TURNS of the other kind. The rows are read several times; what reaches
    the driver are sums over them, whose size doesn't depend on their number.
    """
    width = expanded(np.zeros((1, FEATURES))).shape[1]

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        wide, good = expanded(_matrix(batch.column("x"))), batch.column("good").to_numpy(zero_copy_only=False)
        return np.concatenate([[good.sum(), (~good).sum()], wide.sum(axis=0), (wide**2).sum(axis=0)])

    sums = _totals(rows, moments, 2 + 2 * width)
    good, bad = int(sums[0]), int(sums[1])
    mean, squares = sums[2:].reshape(2, width) / max(good + bad, 1)
    scale, weights = np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-6, np.zeros(width)
    if not good or not bad:
        return Ranking(mean, scale, weights, -30.0)
    blocks = stored(_blocks(rows, good, bad), "blocks")
    for _ in range(12):  # Newton steps on the logistic loss of the differences

        def slopes(batch: pa.RecordBatch, weights: np.ndarray = weights) -> np.ndarray:
            total, slope, curve = 0, np.zeros(width), np.zeros((width, width))
            for row in batch.to_pylist():
                won, lost = (expanded(np.frombuffer(row[k]).reshape(-1, FEATURES)) / scale for k in ("good", "bad"))
                most = max(len(won), len(lost)) if len(won) and len(lost) else 0
                for turn in range(TURNS):
                    for first in range(0, most, SLICE):
                        i = np.arange(first, min(first + SLICE, most))
                        difference = won[i % len(won)] - lost[(i + turn * len(lost) // TURNS) % len(lost)]
                        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
                        total += len(p)
                        slope += difference.T @ p
                        curve += (difference * (p * (1 - p))[:, None]).T @ difference
            return np.concatenate([[total], slope, curve.ravel()])

        sums = _totals(blocks, slopes, 1 + width + width**2)
        slope = sums[1 : 1 + width] / sums[0] - penalty * weights
        step = np.linalg.solve(sums[1 + width :].reshape(width, width) / sums[0] + penalty * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    model = Ranking(mean, scale, weights, 0.0)
    return replace(model, cut=_best_cut(rows, model, good, bad))


def _best_cut(rows: DataFrame, model: Ranking, good: int, bad: int) -> float:
    """Between score quantiles of both kinds: where the share of good texts below and that of bad ones above have the smallest sum.

    The shares are counted over all rows.
    """

    def able(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.abilities(_matrix(batch.column("x")))), batch.column("good")], ["ability", "good"])

    able_rows = rows.select("x", "good").mapInArrow(able, "ability double, good boolean")
    quantiles = np.unique([able_rows.filter(kind).approxQuantile("ability", np.linspace(0, 1, 501).tolist(), 1e-4) for kind in ("good", "not good")])
    steps = (quantiles[1:] + quantiles[:-1]) / 2 if len(quantiles) > 1 else quantiles

    def below(batch: pa.RecordBatch) -> np.ndarray:
        at, kind = np.searchsorted(steps, model.abilities(_matrix(batch.column("x"))), side="right"), batch.column("good").to_numpy(zero_copy_only=False)
        return np.concatenate([np.bincount(at[k], minlength=len(steps) + 1) for k in (kind, ~kind)])

    lost, passed = np.cumsum(_totals(rows, below, 2 * len(steps) + 2).reshape(2, -1), axis=1)[:, :-1] / np.array([[good], [bad]])
    error = lost + (1 - passed)
    best = np.flatnonzero(error <= error.min() + 1e-9)
    return float(steps[[best[0], best[-1]]].mean())


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = features(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "x"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all of `labels` (doc_id, label: 1 good, 0 bad).

    Rows with a null label or an unknown doc_id are passed over; of several labels for one doc_id the smallest counts.
    """
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg((F.min("label") > 0).alias("good"))
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == "doc_id")
    # features are far smaller than texts, so they are what the join moves
    found = in_batches(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(_feature_rows, f"doc_id {kind}, x array<double>")
    return fit(stored(found.join(known, "doc_id").select("doc_id", "x", "good"), "labelled"))


def score_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """One row (doc_id, score) for each row of `docs`; CUT_SCORE and more, of 1, means good.

    Null and empty texts get the score of a text without words. Other columns are ignored.
    """
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(features(batch.column(1))))], ["doc_id", "score"])

    return in_batches(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: Ranking) -> DataFrame:
    """The rows of `docs`, with all columns, whose text scores CUT_SCORE or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(features(batch.column("text"))) >= CUT_SCORE))

    return in_batches(docs).mapInArrow(run, docs.schema)
