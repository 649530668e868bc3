"""The operations of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import literal_frame
from ..session import job_folder
from . import alignment, contamination, jaccard, language, merkle, neighbours, packing, quality, repeats, sharding, tokencounts, toxicity, urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out():
    """Documents that no model learns from: a fifth of them, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learning_labels(labels: DataFrame, column: str) -> DataFrame:
    return labels.filter(~held_out()).select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a ranking learned from labelled pairs."""
    docs = table(spark, folder, "documents")
    model = quality.learn_quality(docs, learning_labels(table(spark, folder, "labels"), "quality"))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.CUT_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from labels."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, learning_labels(table(spark, folder, "labels"), "toxic"))
    scores = toxicity.score_toxicity(docs, lexicon)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by string kernels learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language.predict_language(docs, language.learn_languages(docs, learning_labels(docs, "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose five-word shingles overlap by 80 % or more."""
    return jaccard.similar_classes(table(spark, folder, "documents"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur twice in the corpus."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, changed words included."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed in sequences of 4096 tokens; the tokenizer is found through TOKENIZER_DIR."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written to shards of at most 64 MiB of text: the shard and size of each."""
    docs, size = table(spark, folder, "documents"), F.octet_length("text")
    written = sharding.write_shards(docs, "doc_id", size, job_folder(spark, "llm/shards", fresh=True))
    return written.select("doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), "shard")


URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by the longest host and path rule that fits their url."""
    return urls.judge_urls(table(spark, folder, "pages"), literal_frame(spark, URL_RULES, "rule string, verdict string"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and which have more than a context of 512 holds."""
    return tokencounts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in each document."""
    return alignment.align_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, tried on a copy in which every fifth one, by a checksum of its id, has lost its capitals."""
    small = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", urls.CAPITALS, urls.SMALL)).otherwise(F.col("text"))
    proofs = merkle.prove_rows(table(spark, folder, "documents"), present={"text": small})
    proofs = proofs.withColumn("folded_root", merkle.fold(F.col("present_leaf"), F.col("proof")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
