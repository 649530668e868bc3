"""Splitting texts into the pieces that a byte-level BPE tokenizer merges separately.

Merges never cross these pieces, so the tokens of a text are those of its pieces, and each distinct piece needs
encoding only once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import regex

# Contractions, then letters, digits and other marks with at most one space before them, then white space.
PIECE = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_GAP = regex.compile(r"(?<=\S)\s")  # a piece never goes on from a mark to white space
STRETCH = 1 << 18  # characters that are split at once
REMEMBERED = 300_000
LONGEST = 64  # characters of a piece that is remembered


def byte_level(definition: str):
    """The tokenizer of a JSON definition, after making sure that it splits texts as above."""
    from tokenizers import Tokenizer

    parts = json.loads(definition)
    split, plain = parts["pre_tokenizer"] or {}, parts["normalizer"] is None and parts["model"]["type"] == "BPE"
    if not plain or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
        raise ValueError("this needs a byte-level BPE tokenizer without normalizer or added first space")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class Splitter:
    """Pieces of texts, stretch by stretch.

    Characters that this Python's Unicode tables don't know yet may count as letters for one library and not for
    another; `known` tells whether a text is free of them.
    """

    def __init__(self):
        self.seen: set[str] = set()

    def known(self, text: str) -> bool:
        if text.isascii() or self.seen.issuperset(text):
            return True
        new = set(text) - self.seen
        fine = {c for c in new if unicodedata.category(c) != "Cn"}
        self.seen |= fine
        return len(fine) == len(new)

    @staticmethod
    def pieces(text: str) -> Iterator[list[str]]:
        start = 0
        while start < len(text):
            gap = _GAP.search(text, start + STRETCH) if len(text) - start > STRETCH else None
            end = gap.start() if gap else len(text)
            yield PIECE.findall(text, start, end)
            start = end


class Remembered(dict):
    """What `encode` gives for each piece; short pieces are encoded once and remembered, up to a bound."""

    def __init__(self, encode, always: dict | None = None):
        super().__init__(always or {})
        self.encode, self.always = encode, always or {}

    def __missing__(self, piece: str):
        found = self.encode(piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED + len(self.always):
                self.clear()
                self.update(self.always)
            self[piece] = found
        return found

    def learn(self, pieces: Iterable[str], encode_all) -> None:
        """Encode the new ones of `pieces` together, which takes less time than one by one."""
        pieces = set(pieces)
        new = pieces.difference(self)
        if len(self) + len(new) > REMEMBERED + len(self.always):
            self.clear()
            self.update(self.always)
            new = pieces.difference(self)
        new = [p for p in new if len(p) <= LONGEST]
        self.update(zip(new, encode_all(new), strict=True))
