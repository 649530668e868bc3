"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that its predecessor kept, and returns the
next documents; the last one returns the packed pieces. `run` writes every stage's rows and reads them
again, so a stage that fails does not repeat earlier ones. Rows are told apart by id and text, so those
without a doc_id, or with one that other texts have too, are judged like all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm import contamination, jaccard, packing, quality, repeats
from rentalytics.llm.queries import learning_labels, table
from rentalytics.llm.tables import stored


def row_key():
    return F.xxhash64("doc_id", "text")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    model = quality.learn_quality(docs, learning_labels(table(spark, sf_dir, "labels"), "quality"))
    return quality.keep_good(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near copies."""
    rows = docs.withColumn("row_key", row_key())
    classes = jaccard.similar_classes(rows.select(F.col("row_key").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.select("row_key", "doc_id").join(classes, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages of over 50 words that occur elsewhere too; those with nothing left go."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("before"))
    left = repeats.remove_passages(rows, carry="before")
    text = F.when(F.col("n_removed") == 0, F.col("before.text")).otherwise(F.col("text"))
    left = left.withColumn("text", text).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select(*[changed.get(f.name, F.col(f"before.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    found = contamination.contaminated(docs.select(row_key().alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return docs.withColumn("row_key", row_key()).join(found.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").drop("row_key")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    rows = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, sf_dir), name.replace(" ", "_"))
    return rows
