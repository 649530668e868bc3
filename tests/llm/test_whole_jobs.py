"""The pipeline as a whole, and vector search at its default setting."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rentalytics.llm import neighbours
from rentalytics.llm.tables import stored, work_tables
from rentalytics.session import work_root


def test_vector_search_finds_most_neighbours_by_default(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = [r for r in vectors.select("vec_id", "embedding").collect() if r.embedding and None not in r.embedding]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, shard=400).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query, near in found.items():
        score = x @ x[ids == query][0]
        score[ids == query] = -np.inf
        hits += len(near & set(ids[np.argsort(-score)[:20]].tolist()))
    assert hits >= 0.9 * 20 * len(found) and len(found) == sum(i % 20 == 0 for i in ids)


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    documents = {r.doc_id for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    got = corpus_pipeline.run(spark, sf0001).toPandas()
    assert 0 < got.doc_id.nunique() < len(documents) and set(got.doc_id) < documents
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 4096 and (own.offset == own.length.cumsum() - own.length).all()


def test_work_tables_go_with_their_block(spark, tmp_path):
    outside = stored(spark.range(3), "outside")
    folders = {d for d, _, _ in os.walk(work_root(spark).removeprefix("file:"))}
    with work_tables(spark):
        stored(stored(spark.range(5), "inside"), "inside").write.parquet(str(tmp_path / "kept"))
        during = {d for d, _, _ in os.walk(work_root(spark).removeprefix("file:"))}
    after = {d for d, _, _ in os.walk(work_root(spark).removeprefix("file:"))}
    assert len(during - folders) >= 2 and {os.path.basename(d) for d in after - folders} <= {"inside"}
    assert outside.count() == 3 and spark.read.parquet(str(tmp_path / "kept")).count() == 5
