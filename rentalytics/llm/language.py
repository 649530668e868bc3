"""Language identification by string kernels.

The kernel of two texts compares which byte n-grams occur in them (presence, not counts), blended
over several n. A sample of landmark texts spans the kernel's space (Nyström), in which one
ridge regression for each language separates it from the rest. Since the kernel is linear in
the presence bits, landmarks and regressions fold into one matrix, and a block of texts is scored by
one product for each n.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import drawn, in_batches
from .words import mix, slices, text_bytes

SAMPLE = 3000  # labelled texts that a model is fitted on, beside those added for rare languages
EACH = 20  # labelled texts of each language at least, if it has as many
LANDMARKS = 400
LENGTHS = (2, 3, 4)
BITS = 4096
WINDOW = 4096  # bytes of text whose n-grams share the bits
ROWS = 512
_LETTER = np.arange(256, dtype=np.uint64)
_LETTER[:65] = 32
_LETTER[65:91] += 32
_LETTER[91:97] = 32
_LETTER[123:128] = 32


def presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of windows of up to WINDOW bytes: the text of each, its length, and which hashed n-grams occur in it.

    The last are 0 and 1 with shape (windows, lengths, BITS). Longer texts are cut into equal windows: over a whole one, nearly every n-gram
    of any language turns up once, and the bits would tell nothing.
    """
    raw, offsets = text_bytes(texts)
    size = np.diff(offsets)
    windows = np.maximum(1, -(-size // WINDOW))
    owner = np.repeat(np.arange(len(size)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    offsets = np.append(offsets[owner] + size[owner] * place // windows[owner], offsets[-1])
    for first, last in slices(offsets):
        for a in range(first, last, ROWS):
            b = min(a + ROWS, last)
            out = np.zeros((b - a, len(LENGTHS), BITS), np.float32)
            part, length = _LETTER[raw[offsets[a] : offsets[b]]], np.diff(offsets[a : b + 1])
            row = np.repeat(np.arange(b - a), length)
            gram = part.copy()
            for k in range(1, max(LENGTHS)):
                gram = (gram[:-1] << np.uint64(8)) | part[k:]
                if k + 1 in LENGTHS:
                    whole = row[: len(gram)] == row[k:]
                    out[row[: len(gram)][whole], LENGTHS.index(k + 1), (mix(gram) & np.uint64(BITS - 1)).astype(np.int64)[whole]] = 1
            yield owner[a:b], length, out


def _unit(bits: np.ndarray) -> np.ndarray:
    return bits / np.sqrt(np.maximum(bits.sum(axis=2, keepdims=True), 1)) / np.sqrt(len(LENGTHS))


@dataclass
class Languages:
    names: list[str]
    weights: np.ndarray  # (lengths * BITS, languages)

    def margins(self, bits: np.ndarray) -> np.ndarray:
        return _unit(bits).reshape(len(bits), -1) @ self.weights


def fit(bits: np.ndarray, langs: np.ndarray, landmarks: int = LANDMARKS, penalty: float = 1e-2) -> Languages:
    names = sorted(set(langs.tolist()))
    if not names:
        return Languages(["und"], np.zeros((len(LENGTHS) * BITS, 1), np.float32))
    x = _unit(bits).reshape(len(bits), -1).astype(np.float64)
    turn = np.empty(len(langs), int)  # the k-th text of its language: landmarks are taken evenly
    for name in names:
        turn[langs == name] = np.arange((langs == name).sum())
    chosen = x[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    keep = values > 1e-6 * max(values.max(), 1e-12)
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = x @ chosen.T @ root
    target = np.where(langs[:, None] == np.array(names), 1.0, -1.0)
    share = np.array([(langs == n).mean() for n in names])
    middle = 2 * share - 1
    solved = np.linalg.solve(mapped.T @ mapped + penalty * len(x) / 100 * np.eye(mapped.shape[1]), mapped.T @ (target - middle))
    return Languages(names, (chosen.T @ (root @ solved)).astype(np.float32))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows = [[] for _ in range(batch.num_rows)]
        for owner, _, block in presence(batch.column(0)):
            for text, bits in zip(owner.tolist(), np.packbits(block.astype(np.uint8).reshape(len(block), -1), axis=1), strict=True):
                windows[text].append(bits.tobytes())
        rows = [found[len(found) // 2] for found in windows]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["bits", "lang"])


def learn_languages(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Languages:
    """Fit on `labels` (doc_id, label: a language name): `sample` of them, drawn by hash, and EACH of every language.

    Of a text longer than a window, the one in its middle is learned.
    """
    known = drawn(labels, sample, EACH).select("doc_id", F.col("label").alias("lang"))
    found = in_batches(docs).select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id").select("text", "lang").mapInArrow(_sampled, "bits binary, lang string").toPandas()
    bits = np.unpackbits(np.frombuffer(b"".join(found["bits"]), np.uint8)).reshape(-1, len(LENGTHS), BITS)
    return fit(bits, found["lang"].to_numpy())


def predict_language(docs: DataFrame, model: Languages) -> DataFrame:
    """One row (doc_id, lang_pred, score) for each row of `docs`: the language with the highest mean margin over the text's windows.

    Texts that are null or have no letter are `und` with score 0. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins, size = np.zeros((batch.num_rows, len(model.names))), np.zeros((batch.num_rows, 1))
            for owner, length, bits in presence(batch.column(1)):
                np.add.at(margins, owner, model.margins(bits) * length[:, None])
                np.add.at(size, owner, length[:, None])
            margins /= np.maximum(size, 1)
            best = margins.argmax(axis=1)
            sharp = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            names = [model.names[k] if some else "und" for k, some in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.where(lettered, 1 / sharp.sum(axis=1), 0.0), pa.float64())], ["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return in_batches(docs).select("doc_id", text.alias("text"), lettered).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
