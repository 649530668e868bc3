"""Operations on documents against brute-force versions, on rows that the tests make up."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentalytics.llm import contamination, jaccard, language, packing, quality, repeats, sharding, toxicity

DOCS = "doc_id long, text string, n long, id string, score double, row string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgé", k=draw.randint(1, 7))) for _ in range(n)]


def sample_texts():
    """Made-up texts: null, blank, short, long, copies, near copies and shared passages."""
    base, other, passage = words(120, 1), words(90, 2), words(80, 3)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (3, 40, 80)]
    far = [" ".join("other" if i % 9 == k else w for i, w in enumerate(base)) for k in range(3)]
    shared = [" ".join([*words(30, 10 + k), *passage, *words(30, 20 + k)]) for k in range(4)]
    rest = [None, "", " \t\n", "one", "One", "two words", " ".join(words(6000, 5)), "aaaa " * 300, "x" * 900]
    return [" ".join(base), " ".join(base).upper(), *near, *far, " ".join(other), *shared, *rest]


def frame(spark, texts):
    rows = [(k, t, 1, "clash", 0.5, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def quoting_texts():
    """Made-up texts that quote one passage, some of them nearly equal."""
    passage = words(40, 90)
    own = [" ".join([*passage[k % 5 :], *words(25, 100 + k)]) for k in range(60)]
    return [*own, *(f"{t} end" for t in own[:6])]


@pytest.mark.parametrize(("part", "listed"), [(2, jaccard.LISTED), (jaccard.PART, jaccard.LISTED), (jaccard.PART, 3)])
def test_similar_classes_equal_brute_force(spark, part, listed):
    texts = [*sample_texts(), *quoting_texts()]
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    got = jaccard.similar_classes(frame(spark, texts), part=part, listed=listed).collect()
    assert sorted(map(tuple, got)) == [(k, len(s), label[k]) for k, s in enumerate(sets)]


def test_unlisted_common_shingles_bring_no_texts_together(spark):
    texts = frame(spark, quoting_texts()).select("doc_id", "text")
    common = jaccard.common_shingles(texts.select("text"), 5)
    none = spark.sparkContext.broadcast(np.zeros(0, np.int64))
    sets = texts.mapInArrow(jaccard._described(5, 80, none), "id long, n long, a long, b long, rare array<long>, often array<long>, point binary").select("id", "n", "rare", "often")
    again = jaccard._chosen_again(sets, texts, common, common, 5, 80)
    held = common.count()
    assert held > 20 and sets.select(F.explode("rare").alias("shingle")).join(common, "shingle").count() > 0
    assert again.select(F.explode("rare").alias("shingle")).join(common, "shingle").count() == 0
    size = F.size("rare") + F.size("often")
    assert sorted(map(tuple, again.select("id", "n", size).collect())) == sorted(map(tuple, sets.select("id", "n", size).collect()))


@pytest.mark.parametrize(("length", "most"), [(400, 20_000), (40, 20_000), (40, 1)])
def test_repeats_equal_brute_force(spark, length, most):
    data = [(t or "").encode() for t in sample_texts()]
    seen = {}
    for d in data:
        for k in range(len(d) - length + 1):
            seen[d[k : k + length]] = seen.get(d[k : k + length], 0) + 1
    want, whole = {}, {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        want[k] = (len(d), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(d) else 0, hashlib.sha256(kept).hexdigest())
        character = np.cumsum([b & 0xC0 != 0x80 for b in d])
        whole[k] = bytes(b for b, c in zip(d, character, strict=True) if c not in set(character[gone[:-1]])).decode()
    got = repeats.remove_repeats(frame(spark, sample_texts()), length, most).collect()
    assert {r["doc_id"]: r["text"] for r in got} == whole
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == want


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, most):
    """All texts are made up for the test."""
    short, long, unspaced = words(50, 30), ["ab", *words(50, 31)], "".join(words(200, 32))
    texts = [*sample_texts(), *(" ".join([*words(20, 40 + k), *part, *words(20, 60 + k)]) for k, part in enumerate([short, short, long, [w.upper() if w.isascii() else w for w in long], [unspaced], [unspaced]]))]
    found = [[(m.start(), m.end(), re.sub("[A-Z]", lambda c: c[0].lower(), m[0].decode("latin-1"))) for m in re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for t in texts]
    seen = Counter(tuple(w for *_, w in f[k : k + 51]) for f in found for k in range(len(f) - 50))
    strings = Counter(d[k : k + 400] for d in ((t or "").encode() for t in texts) for k in range(len(d) - 399) if len(d[k : k + 400].split()) <= 20)
    want = {}
    for n, (text, f) in enumerate(zip(texts, found, strict=True)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(f) - 50):
            if seen[tuple(w for *_, w in f[k : k + 51])] > 1:
                gone[f[k][0] : f[k + 50][1]] = True
        for k in range(len(data) - 399):
            if strings[data[k : k + 400]] > 1:
                gone[k : k + 400] = True
        want[n] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_passages(frame(spark, texts), most_contexts=most).collect()}
    assert got == want
    assert [len(got[n].split()) for n in range(len(texts) - 6, len(texts) - 2)] == [90, 90, 40, 40]


def test_pipeline_removes_passages_of_over_50_words(spark):
    """The passage, 51 words in fewer than 400 bytes, is made up for the test."""
    passage = " ".join(f"w{k}" for k in range(51))
    docs = frame(spark, [f"first {passage} one", f"second {passage} two"]).withColumn("n_chars", F.length("text"))
    got = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"].split() for r in got} == {0: ["first", "one"], 1: ["second", "two"]}


def test_pipeline_keeps_clean_documents_without_an_own_id(spark, tmp_path):
    """All texts are made up for the test."""
    a, b, c, d, item = (" ".join(words(60, 70 + k)) for k in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (3, a), (2, a), (None, item), (7, item + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.without_near_copies(spark, docs, "")
    assert {tuple(r) for r in left.collect()} == {(2, a), (None, b), (7, c), (7, d), (7, item + " end")}
    left = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, left.collect())) == Counter(rows[:6])


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*sample_texts(), "Don't 'they're <|endoftext|> x<|endoftext|>y é, a1b2.c''d"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = packing.pack_documents(frame(spark, texts), TOKENIZER, 300).toPandas()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(p, a, len(ids[a : a + 300]), zlib.crc32(ids[a : a + 300].tobytes())) for p, a in enumerate(range(0, len(ids), 300))]
        own = got[got.doc_id == k].sort_values("piece")
        assert list(own[["piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 300
        assert (own.offset == own.length.cumsum() - own.length).all()


def test_plain_words_need_no_splitting_before_they_are_tokenized():
    from tokenizers import Tokenizer

    text = "Plain WORDS of letters, don't x1 éa"
    tokens, split = packing.WordTokens(Path(TOKENIZER).read_text(encoding="utf-8")), []
    whole = tokens._tokens
    tokens._tokens = lambda words: split.extend(words) or whole(words)
    (_, ids, _), = tokens.encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, packing.END]
    assert split and not any(w.isascii() and w.isalpha() for w in split)


def test_bin_completion_finds_full_sequences():
    sequence, _ = packing.complete(np.array([6, 5, 5, 4, 4, 3, 2, 1]), 10)
    assert sequence.max() + 1 == 3


def test_fillings_waste_as_little_as_possible():
    draw = random.Random(9)
    for _ in range(300):
        sizes = sorted(draw.choices(range(1, 60), k=draw.randint(1, 9)))
        room, left = draw.randint(0, 120), {v: sizes.count(v) for v in sizes}
        values = sorted(left)
        got = packing.best_filling(values, left, room, packing.reachable(values, 120))
        sums = {sum(c) for n in range(len(sizes) + 1) for c in itertools.combinations(sizes, n)}
        assert sum(got) == max(x for x in sums if x <= room) and all(got.count(v) <= left[v] for v in got)


def test_packing_is_never_worse_than_best_fit():
    draw = np.random.default_rng(4)
    for low, high in ((1, 100), (25, 38), (40, 70), (30, 60), (100, 101)):
        sizes = draw.integers(low, high, 700)
        for way in (packing.pack, packing.best_fit):
            sequence, offset = way(sizes, 100)
            order = np.lexsort((offset, sequence))
            ends = (offset + sizes)[order]
            begins = np.diff(sequence[order], prepend=-1) > 0
            assert ends.max() <= 100 and (offset[order] == np.where(begins, 0, np.roll(ends, 1))).all()
        assert packing.pack(sizes, 100)[0].max() <= packing.best_fit(sizes, 100)[0].max()


def test_contaminated_documents_are_found_despite_changed_words(spark):
    item, clean = words(40, 50), words(300, 51)
    changed = ["other" if k in (7, 20, 33) else w for k, w in enumerate(item)]
    texts = [" ".join([*clean[:50], *item, *clean[50:]]), " ".join([*clean[50:90], *changed]), " ".join(clean), None, "", " ".join(item[:10])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(item))], "item_id long, text string")
    got = contamination.contaminated(frame(spark, texts), items).collect()
    assert {r["doc_id"]: r["items"] for r in got} == {0: [1, 4], 1: [1, 4]}


def test_short_benchmark_items_are_found_word_for_word(spark):
    """All texts are made up for the test."""
    texts = ["so Who wrote it? they asked", "who wrote that it?", "who wrote", "wrote it?", "a b c d e f g"]
    items = spark.createDataFrame([(0, None), (1, "who wrote it?"), (2, ""), (3, "a b c d e f g"), (4, "a b c d x f g")], "item_id long, text string").coalesce(1)
    got = contamination.contaminated(frame(spark, texts), items).collect()
    assert {r["doc_id"]: (r["items"], r["n_words"]) for r in got} == {0: ([1], 3), 4: ([3], 7)}


def test_shards_keep_their_limit(spark):
    rows = [(k % 50 if k < 150 else 7, k % 90, "x" * (k % 40)) for k in range(400)] + [(7, 1, "same")] * 60 + [(8, 0, "y" * 900), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, text string")
    got = sharding.assign_shards(docs, "doc_id", F.length("text"), 200).toPandas()
    assert len(got) == len(rows)
    by = got.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((by["sum"] <= 200) | (by["count"] == 1)).all()
    names = sorted(by.index)
    assert not any(b.startswith(a) and b[len(a) : len(a) + 1] != "." for a, b in itertools.pairwise(names))


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = [(k, "x" * (k % 40), "a column of its own") for k in range(300)] + [(7, "same" * 9, None)] * 30 + [(None, None, None), (8, "y" * 900, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Shard string")
    path = str(tmp_path / "shards")
    got = sharding.write_shards(docs, "doc_id", F.length("text"), path, 500)
    assert got.columns == ["doc_id", "text", "Shard", "shard_"]
    kept = got.toPandas()
    order = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted((tuple(r)[:3] for r in got.collect()), key=order) == sorted(rows, key=order)
    by = kept.groupby("shard_").text.agg([lambda t: t.fillna("").str.len().sum(), "size"])
    assert ((by.iloc[:, 0] <= 500) | (by["size"] == 1)).all() and len(by) > 12
    folders = [f for f in os.listdir(path) if f.startswith("shard_=")]
    assert {f.split("=")[1] for f in folders} == set(by.index)
    assert all(sum(n.endswith(".parquet") for n in os.listdir(f"{path}/{f}")) == 1 for f in folders)
    assigned = sharding.assign_shards(docs, "doc_id", F.length("text"), 500).toPandas()
    assert assigned.shard.value_counts().to_dict() == by["size"].to_dict()


def test_quality_is_learned_from_all_labels(spark):
    """A few noisy texts, made up for the test, whose ids have the greatest hashes among thousands of labelled ones."""
    draw = random.Random(5)
    ids = [r.id for r in spark.range(4100).orderBy(F.xxhash64("id")).collect()]
    bad = set(ids[-20:])
    rows = [(k, " ".join(("#" if k in bad else "") + draw.choice("the and of thing with".split()) for _ in range(20)), int(k not in bad)) for k in ids]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    scores = quality.score_quality(table, quality.learn_quality(table.select("doc_id", "text"), table.select("doc_id", "label")))
    assert {r.doc_id for r in scores.filter(F.col("score") < quality.CUT_SCORE).collect()} == bad


def test_models_on_held_out_rows(spark):
    """The insults and languages are made up for the test."""
    draw = random.Random(3)
    kinds = {"en": "the and of thing with".split(), "de": "der und mit nicht über".split()}
    rows = []
    for k in range(240):
        lang = "en" if k % 2 else "de"
        own = [draw.choice(kinds[lang]) + draw.choice("abcd") for _ in range(60)]
        if k % 3 == 0:
            own[draw.randrange(60)] = draw.choice(["1d10t", "ѕtupid", "worthless!"])
        text = " ".join(own)
        rows.append((k, text.upper().replace(" ", "!! ") if k % 5 == 0 else text, lang, int(k % 5 != 0), int(k % 3 == 0)))
    table = spark.createDataFrame([*rows, (240, None, None, None, None), (241, "", None, 1, 0)], "doc_id long, text string, lang string, good int, toxic int")
    learn = table.filter("doc_id % 4 != 1")
    truth = {r[0]: r for r in rows if r[0] % 4 == 1}

    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(table, quality.learn_quality(table, learn.select("doc_id", F.col("good").alias("label")))).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= quality.CUT_SCORE) == r[3] for k, r in truth.items())

    lexicon = toxicity.learn_lexicon(table, learn.select("doc_id", F.col("toxic").alias("label")))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, lexicon).collect()}
    assert scores[240] == scores[241] == 0
    assert all((scores[k] >= 0.5) == r[4] for k, r in truth.items())

    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(table, language.learn_languages(table, learn.select("doc_id", F.col("lang").alias("label")))).collect()}
    assert found[240] == found[241] == "und"
    assert all(found[k] == r[2] for k, r in truth.items())


def test_rare_languages_are_learned(spark):
    """The languages are made up for the test."""
    draw = random.Random(4)
    kinds = {"common": "the and of thing with".split(), "other": "der und mit nicht über".split(), "rare": "zo kivu plaq xym jojo".split()}
    langs = ["rare" if k % 100 == 7 else "other" if k % 2 else "common" for k in range(600)]
    table = spark.createDataFrame([(k, " ".join(draw.choices(kinds[n], k=40)), n) for k, n in enumerate(langs)], "doc_id long, text string, label string")
    model = language.learn_languages(table, table.filter("doc_id < 400").select("doc_id", "label"), sample=30)
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(table, model).collect()}
    assert [found[k] for k in range(600)] == langs


def test_texts_of_any_length_keep_their_language(spark, sf001):
    """Documents of one language joined to texts of 1 KB to 4 MB."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang is not null and text is not null and doc_id % 50 != 0")
    model = language.learn_languages(docs, docs.filter("doc_id % 3 != 0").select("doc_id", F.col("lang").alias("label")))
    texts = {r.lang: " ".join(sorted(r.texts)) for r in docs.filter("doc_id % 3 = 0").groupBy("lang").agg(F.collect_set("text").alias("texts")).collect()}
    rows = [(k, lang, (text * (size // len(text) + 1))[:size]) for lang, text in texts.items() for k, size in enumerate((1_000, 20_000, 200_000, 4_000_000))]
    joined = spark.createDataFrame([(f"{lang} {k}", text) for k, lang, text in rows], "doc_id string, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(joined, model).collect()}
    assert found == {f"{lang} {k}": lang for k, lang, _ in rows}


def test_toxic_rate_equals_a_plain_search():
    """The words are made up for the test."""
    draw, weights = random.Random(9), {"scum": 2.0, "vermin": 3.0, "ver": 0.5}
    lexicon = toxicity.Lexicon(weights, exceptions=())
    rate = lexicon.matcher()
    for _ in range(200):
        own = draw.choices(["scum", "scummy", "pondscum", "verm1n", "vertical", "SCUM", "river", "a"], k=draw.randrange(1, 30))
        plain = [w.lower().replace("1", "i") for w in own]
        found = sum(weight for w in plain for stem, weight in weights.items() if w.startswith(stem))
        assert rate(" ".join(own)) == pytest.approx(100 * found / ((len(" ".join(own)) + 2) / 6 + 10))


def test_best_cut_equals_trying_every_rate():
    draw = np.random.default_rng(1)
    for _ in range(50):
        toxic, clean = draw.integers(0, 9, 40) / 4.0, draw.integers(0, 5, 90) / 4.0
        cuts = sorted({r for r in toxic if r > 0})
        best = min(cuts, key=lambda c: (toxic < c).mean() + (clean >= c).mean())
        assert toxicity.best_cut(toxic, clean) == (best + max([r for r in (*toxic, *clean) if r < best], default=0.0)) / 2
    assert toxicity.best_cut(np.zeros(3), np.ones(2)) is None


def test_exception_phrases_are_harmless():
    rate = toxicity.Lexicon({"trash": 3.0}).matcher()
    assert rate("put it in the trash can") == 0 < rate("they are trash")


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    labels = none.select("doc_id", F.col("n").alias("label"))
    results = [
        jaccard.similar_classes(none), repeats.remove_repeats(none), repeats.remove_passages(none), packing.pack_documents(none, TOKENIZER), contamination.contaminated(none, items),
        sharding.assign_shards(none, "doc_id", F.length("text")), quality.score_quality(none, quality.learn_quality(none, labels)),
        toxicity.score_toxicity(none, toxicity.learn_lexicon(none, labels)), language.predict_language(none, language.learn_languages(none, labels.select("doc_id", F.lit("en").alias("label")))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
