"""Helpers for jobs of several steps: stored intermediate tables, whole groups, components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_folder
from ..sources.sinks import file_system

_written: list[str] = []  # folders that `stored` made in this process


def in_batches(docs: DataFrame, size: str = "4m") -> DataFrame:
    """`docs`, after telling its session to hand Python tasks at most about `size` bytes at once.

    Long texts would else fill a worker's memory, as batches are mainly bounded by rows.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared work folder and read it back.

    The rows survive the loss of executors, are computed once, and start a new lineage.
    """
    path = job_folder(df.sparkSession, f"llm/{name}", fresh=True)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that operations write within this block when it ends.

    Results are read from them, so write or collect these within the block too. Blocks may be nested, but
    one process should not run other operations of this package in parallel to a block.
    """
    before = len(_written)
    try:
        yield
    finally:
        while len(_written) > before:
            fs, path = file_system(spark, _written.pop())
            fs.delete(path, True)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join Arrow batches that are sorted by `key` so that no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        values = keys.to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(values != last)[-1]) + 1 if (values != last).any() else 0
        if held and (cut or held[-1].column(key)[-1].as_py() != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of the component of each of 0..n-1, joined by the edges a[i]-b[i]."""
    up = np.arange(n)
    while True:
        low = np.minimum(up[a], up[b])
        before = up.copy()
        np.minimum.at(up, before[a], low)
        np.minimum.at(up, before[b], low)
        while not np.array_equal(up, jumped := up[up]):
            up = jumped
        if np.array_equal(up, before):
            return up


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.zeros((2, 0), np.int64)
    for batch in batches:
        new = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
        ids, at = np.unique(np.concatenate([edges, new], axis=1), return_inverse=True)
        at = at.reshape(2, -1)
        edges = np.stack([ids, ids[roots(at[0], at[1], len(ids))]])
    yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges (a long, b long): rows (id, component).

    `component` is the smallest id of the component. Ids without an edge are not returned.
    Every task first replaces its edges by a spanning star, then labels spread in rounds: each
    id takes the smallest label around it and then the label of its label, so that the number
    of rounds is about the logarithm of the longest path. Sums over groups are formed
    before the shuffle, so an id with very many edges is no bottleneck.
    """
    links = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    links = stored(links.mapInArrow(_contract, "a long, b long"), "edges")
    both = links.union(links.select("b", "a")).distinct()
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    total = None
    while total != (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]):
        near = both.join(labels, both.b == labels.id).select(F.col("a").alias("id"), "label")
        nearest = labels.union(near).groupBy("id").agg(F.min("label").alias("label"))
        up = labels.select(F.col("id").alias("label"), F.col("label").alias("above"))
        labels = stored(nearest.join(up, "label").select("id", F.least("label", "above").alias("label")), "labels")
    return labels.withColumnRenamed("label", "component")


def drawn(labels: DataFrame, most: int, each: int = 0) -> DataFrame:
    """At most `most` rows (doc_id, label) with a label, drawn by the hash of doc_id; one for each doc_id.

    Labels with fewer than `each` rows among them get more, up to `each` or all they have.
    """
    one = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    first = one.orderBy(*order).limit(most)
    if not each:
        return first
    place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    return first.union(one.withColumn("place", place).filter(F.col("place") <= each).drop("place")).distinct()


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and n+1 offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
