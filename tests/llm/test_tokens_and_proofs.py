"""Token counts, token alignment and Merkle proofs against plain versions over small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalytics.llm import merkle, queries
from rentalytics.llm.alignment import AlignedWords, ByteTokens, PieceTokens, align_tokens
from rentalytics.llm.tokencounts import count_tokens


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokenizer(plain):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = plain
    return tokenizer


def made_up_texts():
    draw = random.Random(5)
    signs = ["a", "Ab", "the", " ", "  ", "\n", "\t", "'s", "'", "é", "ß", "漢字", "😀", "1", "23", ".", "<|endoftext|>", "▁", "<0x41>", "<s>", " ", "　", "꟝", "\U00016ea0", "internationalisation", "-", "́", "�", "\x00"]
    mixed = ["".join(draw.choices(signs, k=draw.randrange(1, 60))) for _ in range(300)]
    long = " ".join(draw.choices(["river", "stone", "unbelievably", "x1", "\n\n", "año"], k=120_000))
    return [None, "", " ", "   ", "a", "<|endoftext|>", "the cat", "the cat", "The cat's hat", long, "z" * 300_000, *mixed, *mixed[:20]]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, block int")


def test_token_counts_equal_those_of_the_library(texts):
    tokenizer = byte_tokenizer(plain=False)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(texts, path("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(made_up_texts()):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 512), text and text[:80]


def test_no_rows(texts):
    none = texts.limit(0)
    assert count_tokens(none, path("byte_bpe_50k.json")).collect() == []
    assert align_tokens(none, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect() == []
    assert merkle.prove_rows(none.select("doc_id", "text", *[F.lit(None).cast("string").alias(c) for c in ("source", "lang", "n_chars")])).collect() == []


def spans(tokens):
    at, out = 0, []
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def plain_alignment(texts):
    """Every token compared with every other one that may overlap it."""
    from sentencepiece import SentencePieceProcessor

    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    by_a, by_b = byte_tokenizer(plain=True), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    links, groups, out = {}, {}, {}
    for i, text in enumerate(texts):
        out[i] = (0, 0, 0, 0, 0, 0, "")
        if not text:
            continue
        a = [(t, bytes(letters[c] for c in by_a.id_to_token(t))) for t in by_a.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(by_b.id_to_piece(t)[3:5], 16)]) if by_b.is_byte(t) else by_b.id_to_piece(t).replace("▁", " ").encode()) for t in by_b.encode(text)]
        if any(b"".join(raw for _, raw in side) != b" " + text.encode() for side in (a, b)):
            continue
        a, b = spans(a), spans(b)
        found, first = [], 0
        for x, start, end in a:
            while b[first][2] <= start:
                first += 1
            k = first
            while k < len(b) and b[k][1] < end:
                found.append((x, b[k][0]))
                k += 1
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        runs, ka, kb = [], 0, 0
        for cut in cuts:
            na, nb = ka, kb
            while na < len(a) and a[na][2] <= cut:
                na += 1
            while nb < len(b) and b[nb][2] <= cut:
                nb += 1
            runs.append(",".join(str(t) for t, *_ in a[ka:na]) + "|" + ",".join(str(t) for t, *_ in b[kb:nb]))
            ka, kb = na, nb
        links[i], groups[i] = found, (len(a), len(b), len(cuts), hashlib.sha256(";".join(runs).encode()).hexdigest())
    count = Counter(pair for found in links.values() for pair in set(found))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for i, found in links.items():
        n_a, n_b, n_groups, digest = groups[i]
        out[i] = (n_a, n_b, n_groups, len(found), sum(count[p] == highest[p[0]] for p in found), sum(count[p] for p in found), digest)
    return out


def test_alignment_equals_a_plain_one(texts):
    found = align_tokens(texts, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found}
    assert found == plain_alignment(made_up_texts())


def test_known_words_are_aligned_without_tokenizers():
    known = AlignedWords(ByteTokens(Path(path("byte_bpe_50k.json")).read_text(encoding="utf-8")), PieceTokens(Path(path("piece_bpe_32k.model")).read_bytes()))

    def groups(text):
        place, word, _ = known.words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
        return [known.groups[k] for k in place[word]]

    first = groups(" some words, don't  stand\u3000 apart\n here")
    known.by_a.ids = known.by_b.ids = None
    assert len(first) == 4
    assert groups(" some don't words, some") == [first[0], first[2], first[1], first[0]]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root above `nodes` and, for each of them, its way up as runs with a place."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            ways[i].append((nodes[k // 16 * 16 : k // 16 * 16 + 16], k % 16))
        nodes, at = [sha(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], ways


def plain_proofs(rows):
    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sorted(sources[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    out = {}
    for s, way_up in zip(order, above, strict=True):
        for row, way in zip(sorted(sources[s]), trees[s][1], strict=True):
            steps = way + way_up
            text = row[4].translate({c: c + 32 for c in range(65, 91)}) if row[4] is not None and row[0] % 3 == 0 else row[4]
            folded = leaf((*row[:4], text))
            for run, k in steps:
                folded = sha(*run[:k], folded, *run[k + 1 :])
            out[row[0]] = (leaf(row), trees[s][0], root, sha(*[x for run, k in steps for x in run[:k] + run[k + 1 :]]), folded)
    return out


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 17, "": 1, "é": 16, "Z": 2, "a": 4_500, "b": 257, **{f"s{k}": 1 for k in range(20)}}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    random.Random(2).shuffle(sources)
    rows = [(i, s, None if i % 7 == 0 else "en", i % 11, None if i % 13 == 0 else f"Text É {i % 50}") for i, s in enumerate(sources)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, node string, tree string")
    small = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "TEXT", "text")).otherwise(F.col("text"))
    proofs = merkle.prove_rows(docs.repartition(7), present={"text": small})
    proofs = proofs.select("*", merkle.fold(F.col("present_leaf"), F.col("proof")).alias("folded"), F.sha2(merkle.siblings(F.col("proof")), 256).alias("digest"))
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.digest, r.folded) for r in proofs.collect()}
    assert found == plain_proofs(rows)


def test_repeated_rows_and_missing_keys_have_proofs(spark):
    rows = [(None, None, None, None, None)] * 3 + [(1, "a", "en", 1, "x")] * 20 + [(1, "a", "en", 1, "y"), (2, None, "en", 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    proofs = merkle.prove_rows(docs).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(proofs) == len(rows) and len({r.root for r in proofs}) == 1
    assert all(r.folded == r.root and r.present_leaf == r.leaf for r in proofs)


def test_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars int, text string")
    (row,) = merkle.prove_rows(docs).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []


def test_queries_over_a_folder(spark, sf0001):
    """The jobs over whole tables: every fifth text by checksum lost its capitals, and only those that had some fail."""
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("fifth", F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()}
    for r in queries.row_proofs(spark, sf0001).collect():
        text = docs[r.doc_id].text or ""
        assert r.verified == (not docs[r.doc_id].fifth or not any("A" <= c <= "Z" for c in text))
    tokenizer = byte_tokenizer(plain=False)
    for r in queries.token_counts(spark, sf0001).collect():
        assert r.n_tokens == len(tokenizer.encode(docs[r.doc_id].text or "", add_special_tokens=False).ids)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in queries.token_alignment(spark, sf0001).collect()}
    ids = sorted(docs)
    assert found == {ids[i]: v for i, v in plain_alignment([docs[i].text for i in ids]).items()}
