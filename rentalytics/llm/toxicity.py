"""Toxic texts by a weighted lexicon, matched in one pass (Aho-Corasick) after folding disguises.

Letters that look alike (Cyrillic, Greek, full width), accents and digits or signs that stand
for letters are folded first, in the lexicon and the text. An entry matches at the start
of a word, so a stem finds its endings. The sum of the weights, less what stands in an exception
phrase, is divided by the length of the text.
"""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import drawn, in_batches, stored

SAMPLE = 20_000  # labelled texts that a lexicon is learned from at most
STEM = range(4, 11)
MORE_OFTEN = 9  # times that a stem is more frequent in toxic texts at least
#: Insults known beforehand
INSULTS = ("bastard", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
INSULT_WEIGHT = 4.0
#: Phrases in which a listed word is harmless
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "rodeo clown", "circus clown", "pond scum", "sore loser")
#: Signs and letters of other scripts that are written for Latin letters
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "μ": "m", "ν": "v", "ο": "o", "ρ": "p", "σ": "o", "τ": "t", "υ": "u", "χ": "x", "ω": "w",
}


class _Folding(dict):
    """A table for str.translate that is filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code).lower())
        kept = "".join(LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        invisible = unicodedata.category(chr(code)) in ("Cf", "Mn")
        self[code] = "" if invisible else "".join(c if c.isalpha() else " " for c in kept) or " "
        return self[code]


def folded(text: str | None, table: _Folding) -> str:
    """Lower-case look-alikes of the text; everything but letters becomes a space."""
    return f" {(text or '').translate(table)} "


@dataclass
class Lexicon:
    """Stems and their weights; `cut` is the weight per 100 words at which a text counts as toxic."""

    weights: dict[str, float]
    cut: float = 0.5
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    def matcher(self):
        """A function from a text to its rate: weight found per 100 words."""
        import ahocorasick

        table, find, weights = _Folding(), ahocorasick.Automaton(), {}
        for stem, weight in self.weights.items():
            weights[folded(stem, table)[:-1]] = weight
        for phrase in self.exceptions:  # takes back what the words in it add
            text = folded(phrase, table)
            inner = sum(w for s, w in weights.items() for k in range(len(text)) if len(s) > 1 and text.startswith(s, k))
            if inner:
                weights[text] = -inner
        for stem, weight in weights.items():
            if stem.strip():
                find.add_word(stem, weight)
        if not len(find):
            return lambda text: 0.0
        find.make_automaton()

        def rate(text: str | None) -> float:
            plain = folded(text, table)
            found = sum(weight for _, weight in find.iter(plain))
            return 100 * max(found, 0.0) / (len(plain) / 6 + 10) if found else 0.0

        return rate


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words of toxic and of clean texts begin with each stem; the empty stem counts all words."""
    table = _Folding()
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = counts[toxic]
            for word, n in Counter(folded(text, table).split()).items():
                own[""] += n
                for k in STEM:
                    if k <= len(word):
                        own[word[:k]] += n
    stems = list(counts[True].keys() | counts[False].keys())
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([counts[t][s] for s in stems], pa.int64()) for t in (True, False))], ["stem", "toxic", "clean"])


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of the texts, each with the word before it."""
    table = _Folding()
    for batch in batches:
        found = set()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = folded(text, table).split()
            found.update(zip(words, ["", *words[:-1]], itertools.repeat(toxic)))
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_()), strict=True)], ["word", "before", "toxic"])


def _evidence(share: float) -> Column:
    """How much likelier `finds` are, of which `clean_finds` in clean texts, with their own share of toxic ones than with `share` (log)."""
    toxic, clean = F.col("finds"), F.col("clean_finds")
    return toxic * F.log(toxic / (toxic + clean) / share) + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share))).otherwise(0.0)


def best_cut(toxic: np.ndarray, clean: np.ndarray) -> float | None:
    """The rate that parts toxic from clean texts with the smallest sum of both shares of errors; None without a rate above 0."""
    toxic, clean = np.sort(toxic), np.sort(clean)
    cuts = np.unique(toxic[toxic > 0])
    if not len(cuts):
        return None
    missed, alarms = np.searchsorted(toxic, cuts), len(clean) - np.searchsorted(clean, cuts)
    best = cuts[np.argmin(missed / len(toxic) + alarms / max(1, len(clean)))]
    rates = np.concatenate([toxic, clean])
    return float((best + rates[rates < best].max(initial=0.0)) / 2)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn stems and weights from `labels` (doc_id, label: 1 toxic, 0 clean), beside the known insults.

    At most `sample` labelled texts are used, drawn by hash. A stem enters if it begins a far larger share of
    the words of toxic texts, after so many different words that chance can't explain it. Counting the
    words before it, not texts, keeps other words of a much-copied toxic text out.
    """
    known = drawn(labels, sample).select("doc_id", (F.col("label") > 0).alias("toxic"))
    texts = in_batches(docs).select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id").select("text", "toxic").dropDuplicates()
    counts = stored(texts.mapInArrow(_stems, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stems")
    total = counts.filter("stem = ''").first() or {"toxic": 0, "clean": 0}
    words = {kind: max(1, total[kind]) for kind in ("toxic", "clean")}
    often = (F.col("toxic") >= 3) & (F.col("toxic") / words["toxic"] > MORE_OFTEN * F.col("clean") / words["clean"]) & (F.col("stem") != "")
    able = counts.filter(often)
    share = min(0.5, words["toxic"] / (words["toxic"] + words["clean"]))
    starts = F.explode(F.expr(f"transform(sequence({STEM.start}, least({STEM.stop - 1}, length(word))), k -> substring(word, 1, k))"))
    finds = texts.mapInArrow(_followed, "word string, before string, toxic boolean").filter(F.length("word") >= STEM.start)
    finds = finds.select(starts.alias("stem"), "before", "toxic").join(able.select("stem"), "stem", "left_semi").distinct()
    finds = finds.groupBy("stem").agg(F.count_if("toxic").alias("finds"), F.count_if(~F.col("toxic")).alias("clean_finds"))
    # One chance find in ten, among a million stems.
    found = finds.filter((F.col("finds") > 0) & (_evidence(share) >= math.log(1e7))).join(able, "stem").select("stem", "finds", "toxic", "clean").collect()
    sure, able = {r.stem: r.finds for r in found}, {r.stem: (r.toxic, r.clean) for r in found}
    # A stem that nearly always goes on in one way is cut too short; one that begins like a shorter entry adds nothing.
    longer = {s[:k] for s, n in sure.items() for k in range(1, len(s)) if n >= 0.95 * sure.get(s[:k], math.inf)}
    table = _Folding()
    weights = {folded(word, table).strip(): INSULT_WEIGHT for word in INSULTS}
    for stem in sorted(sure.keys() - longer, key=len):
        if not any(stem[:k] in weights for k in range(1, len(stem) + 1)):
            toxic, clean = able[stem]
            weights[stem] = min(INSULT_WEIGHT, math.log((toxic + 1) / words["toxic"] * words["clean"] / (clean + 1)))
    lexicon = Lexicon(weights, exceptions=exceptions)
    rates = score_toxicity(docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id")), "doc_id"), lexicon).join(F.broadcast(known), "doc_id").select("toxic", "rate").toPandas()
    toxic, clean = (rates.loc[rates["toxic"] == kind, "rate"].to_numpy() for kind in (True, False))
    lexicon.cut = best_cut(toxic, clean) or lexicon.cut
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row (doc_id, score, rate) for each row of `docs`: 0.5 and more, of 1, means toxic.

    Null and empty texts score 0. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = lexicon.matcher()
        for batch in batches:
            rates = [rate(t) for t in batch.column(1).to_pylist()]
            scores = [r / (r + lexicon.cut) for r in rates]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())], ["doc_id", "score", "rate"])

    return in_batches(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double, rate double")
