"""Exact token counts without running the tokenizer over the texts.

Most words of a text are whole tokens of the vocabulary. Which vocabulary strings the tokenizer really leaves
whole is proved once, by encoding each of them alone. Such a piece of a text then counts as one token by a look-up; only the
other pieces go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pretokens import PIECE, Remembered, Splitter, byte_level
from .tables import in_batches

LIMIT = 512


def whole_tokens(definition: str) -> list[str]:
    """The vocabulary strings that are one piece and that the tokenizer encodes alone as one token."""
    tokenizer = byte_level(definition)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = sorted({t for t in texts if t not in special and PIECE.fullmatch(t)})
    return [t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Counts the tokens of single texts."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = byte_level(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.single_word or t.lstrip or t.rstrip for t in added):
            raise ValueError("added tokens must match by their plain text alone")
        self.special = regex.compile("|".join(regex.escape(t.content) for t in sorted(added, key=lambda t: -len(t.content))) or r"(?!)")
        self.split = Splitter()
        self.counts = Remembered(self.merged, dict.fromkeys(whole, 1))

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if not self.split.known(text):
            return self.merged(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, pieces)) for part in parts for pieces in self.split.pieces(part))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens, over_limit) for each row of `docs`.

    `tokenizer` is the path of a byte-level BPE definition (JSON). Counts are those of the tokenizers library without begin and end
    tokens; the text of a special token inside a document counts as that one token. A null or empty text has none. `over_limit`
    tells whether there are more than `limit` tokens. Repeated rows stay; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            counts = np.fromiter((counter.count(text.as_py() or "") for text in batch.column(1)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = in_batches(docs).select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
