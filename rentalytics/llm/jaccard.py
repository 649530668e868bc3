"""Texts whose word shingles overlap: an exact Jaccard self-join that returns linked classes.

A text's set holds its distinct runs of `width` words (see `words`). Two texts are linked
when shared * 100 >= percent * union. The steps:

1. Texts with equal sets fall together first, so copies cost nothing later.
2. A linked pair must share one of the rarest (100 - percent) % of either set's shingles, in
   any one order of all shingles. Shingles found in many texts are counted over the whole
   corpus and put last, so a passage that a third of all texts quote brings no texts together.
   Scan tasks know the most frequent ones; texts that still chose another common
   one choose again after a join with the whole count, so the work grows with the texts.
3. Every set is also a point: its shingles are hashed into groups and the group counts are the
   coordinates. The sum of coordinate minima bounds the overlap of two sets; pairs that
   share a rare shingle but fail this bound go.
4. What is left falls into small neighbourhoods. Within one, an R-tree over the points
   finds the pairs of leaves that may hold a link, and their exact overlaps decide. Large
   neighbourhoods are cut into parts, and each pair of parts is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import components, in_batches, ragged, roots, stored, whole_groups
from .words import mix, shingle_sets

COMMON_AT = 10  # texts that must hold a shingle before it counts as common
LISTED = 1 << 18  # common shingles that scan tasks know (the most frequent), which bounds their broadcast to 2 MB
TOGETHER = 4 << 20  # shingles among which a scan task looks for repeated ones
PART = 2048  # sets of one neighbourhood that one task compares with as many others
LEAF = 48


def _repeated(width: int):
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate([*sets, np.zeros(0, np.uint64)])
        values.sort()
        values, counts = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts + 1)], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, values, _ in shingle_sets(batch.column(0), width):
                held.append(values)
                if sum(map(len, held)) >= TOGETHER:
                    yield counted(held)
                    held = []
        yield counted(held)

    return run


def common_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Shingles that many texts hold, with the number of their texts.

    Scan tasks report the shingles that they meet more than once, so a shingle is only missed
    if it is in about as few texts as there are such lots. The order is a matter of speed:
    any order gives the same links.
    """
    found = texts.mapInArrow(_repeated(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return stored(found.filter(F.col("n") >= COMMON_AT), "common")


def _spread(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, at in shingle_sets(batch.column(2), width):
                owner = pa.array(np.repeat(np.arange(first, last), np.diff(at)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(values.view(np.int64))], ["id", "copy", "shingle"])

    return run


def _chosen_again(sets: DataFrame, texts: DataFrame, common: DataFrame, unlisted: DataFrame, width: int, percent: int) -> DataFrame:
    """`sets` (id, n, rare, often), where those with an unlisted common shingle among their rare ones get others.

    The order is the one that scan tasks use: rare shingles by value, then common ones, the most frequent last.
    """
    wrong = sets.select("id", F.explode("rare").alias("shingle")).join(unlisted, "shingle", "left_semi").select("id").distinct()
    wrong = stored(wrong, "choosing")
    held = texts.join(wrong, F.col("doc_id") == F.col("id")).select("id", F.xxhash64("text").alias("copy"), "text")
    held = held.mapInArrow(_spread(width), "id long, copy long, shingle long").join(common, "shingle", "left")
    unsigned = F.col("shingle").bitwiseXOR(F.lit(-(1 << 63)))
    place = F.struct(F.coalesce("n", F.lit(0)).alias("texts"), F.when(F.col("n").isNull(), unsigned).otherwise(F.bitwise_not("shingle")).alias("place"), "shingle")
    again = held.groupBy("id", "copy").agg(F.array_sort(F.collect_set(place)).alias("all")).withColumn("n", F.size("all").cast("long"))
    first = F.slice("all", 1, (F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1).cast("int"))
    parts = (F.filter(first, lambda x: x.texts == 0).shingle.alias("rare"), F.filter(first, lambda x: x.texts > 0).shingle.alias("often"))
    return sets.join(wrong, "id", "left_anti").unionByName(again.select("id", "n", *parts))


def _groups(size: int) -> int:
    """Groups that a set of this size is counted in: a power of two, so that points can be folded."""
    return 1 << max(3, min(14, int(size // 8).bit_length()))


def fold(point: np.ndarray, groups: int) -> np.ndarray:
    """The point that the same set has in fewer groups."""
    return point.reshape(-1, groups).sum(axis=0) if len(point) > groups else point


def _described(width: int, percent: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_value = np.argsort(common.value)
        known = common.value[by_value]
        for batch in batches:
            for first, last, values, at in shingle_sets(batch.column(1), width):
                signed = values.view(np.int64)
                place = np.searchsorted(known, signed)
                place[place == len(known)] = 0
                rank = np.where(known[place] == signed, by_value[place] + 1, 0) if len(known) else np.zeros(len(signed), int)
                rare, often, points = [], [], []
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    size = b - a
                    kept = size - -(-percent * size // 100) + 1 if size else 0
                    order = np.argsort(rank[a:b], kind="stable")[:kept]
                    is_rare = rank[a:b][order] == 0
                    rare.append(signed[a:b][order[is_rare]])
                    often.append(signed[a:b][order[~is_rare]])
                    points.append(np.bincount((values[a:b] & np.uint64(_groups(size) - 1)).astype(np.int64), minlength=_groups(size)).astype(np.uint16).tobytes())
                sums = np.zeros((2, len(values) + 1), np.uint64)
                np.cumsum(mix(values), out=sums[0, 1:])
                np.cumsum(mix(values ^ np.uint64(0x5555555555555555)), out=sums[1, 1:])
                lists = [ragged(np.concatenate([*x, np.zeros(0, np.int64)]), np.concatenate([[0], np.cumsum([len(y) for y in x])])) for x in (rare, often)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(at)), *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums), *lists, pa.array(points, pa.binary())],
                    ["doc_id", "n", "sum_a", "sum_b", "rare", "often", "point"],
                )

    return run


def _near(percent: int):
    """Keep the pairs whose points allow enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, p, q in zip(*(batch.column(k).to_pylist() for k in ("n_a", "n_b", "point_a", "point_b")), strict=True):
                p, q = np.frombuffer(p, np.uint16), np.frombuffer(q, np.uint16)
                groups = min(len(p), len(q))
                keep.append((100 + percent) * int(np.minimum(fold(p, groups), fold(q, groups)).sum()) >= percent * (n + m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Tile the points: cut at the median of the coordinate that varies most, down to leaves."""
    if len(rows) <= LEAF:
        return [rows]
    own = points[rows]
    order = np.argsort(own[:, int(np.argmax(own.var(axis=0)))], kind="stable")
    half = len(rows) // 2
    return _leaves(points, rows[order[:half]]) + _leaves(points, rows[order[half:]])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its linked class. Sets hold distinct values."""
    sizes = np.array([len(s) for s in sets])
    groups = _groups(int(sizes.min()))
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    points = np.zeros((len(sets), groups), np.int64)
    np.add.at(points, (owner, (values & np.uint64(groups - 1)).astype(np.int64)), 1)
    _, value, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner, value = owner[shared[value]], column[value[shared[value]]]
    width, at = int(shared.sum()), np.searchsorted(owner, np.arange(len(sets) + 1))

    def matrix(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), width), np.float32)
        for k, r in enumerate(rows):
            out[k, value[at[r] : at[r + 1]]] = 1
        return out

    leaves = _leaves(points, np.arange(len(sets)))
    low = np.array([points[x].min(axis=0) for x in leaves])
    high = np.array([points[x].max(axis=0) for x in leaves])
    least = low.sum(axis=1)
    label = np.arange(len(sets))
    for i, rows in enumerate(leaves):
        # Two boxes overlap by the minima of their upper corners at most.
        bound = np.minimum(high[i], high[i:]).sum(axis=1)
        own = None
        for j in i + np.flatnonzero((100 + percent) * bound >= percent * (least[i] + least[i:])):
            others = leaves[j]
            if (label[rows] == label[rows[0]]).all() and (label[others] == label[rows[0]]).all():
                continue
            own = matrix(rows) if own is None else own
            both = own @ (own if i == j else matrix(others)).T
            x, y = np.nonzero((100 + percent) * both.astype(np.int64) >= percent * (sizes[rows][:, None] + sizes[others]))
            if len(x):
                label = roots(np.concatenate([rows[x], np.arange(len(sets))]), np.concatenate([others[y], label]), len(sets))
    return label


def _compared(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, node = (table.column(k).to_numpy() for k in ("cell", "id"))
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            found = [node[a:b][linked(sets[a:b], percent)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.concatenate(found))], ["a", "b"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, at in shingle_sets(batch.column(2), width):
                found = [values[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, last - first) for k in (0, 1)), pa.array(found, pa.binary())], ["cell", "id", "shingles"])

    return run


def similar_classes(docs: DataFrame, percent: int = 80, width: int = 5, part: int = PART, listed: int = LISTED) -> DataFrame:
    """One row for each row of `docs` (doc_id long, text string): doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that links lead to, the text itself included. Null and
    empty texts and texts without words have no shingles and are linked with nothing; texts
    with fewer than `width` words have one shingle of all their words. Rows that share a
    doc_id count as one text for the links. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    texts = in_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = common_shingles(texts.select("text"), width)
    top = common.orderBy(F.desc("n"), "shingle").limit(listed).toPandas()
    known = spark.sparkContext.broadcast(top["shingle"].to_numpy(np.int64)[::-1].copy())
    every = stored(texts.mapInArrow(_described(width, percent, known), "doc_id long, n long, sum_a long, sum_b long, rare array<long>, often array<long>, point binary"), "shingles")
    content = ["sum_a", "sum_b", "n"]
    first = stored(every.filter("n > 0").groupBy(*content).agg(F.min("doc_id").alias("id")), "sets")
    sets = every.join(first.select("id"), every.doc_id == F.col("id"), "left_semi").withColumnRenamed("doc_id", "id")

    chosen = sets.select("id", "n", "rare", "often")
    if len(top) == listed:
        last_n, last = (int(x) for x in top[["n", "shingle"]].iloc[-1])
        unlisted = common.filter((F.col("n") < last_n) | ((F.col("n") == last_n) & (F.col("shingle") > last)))
        chosen = stored(_chosen_again(chosen, texts, common, unlisted, width, percent), "chosen")

    posted = chosen.select("id", "n", F.explode("rare").alias("shingle"))
    other = posted.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "shingle")
    pairs = posted.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "shingle").join(other, "shingle")
    fits = (F.col("a") < F.col("b")) & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    pairs = pairs.filter(fits).select("a", "b", "n_a", "n_b").distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("point").alias(f"point_{side}")), side)
    near = pairs.mapInArrow(_near(percent), "a long, b long")
    held = chosen.select("id", F.explode("often").alias("shingle"))
    hubs = held.groupBy("shingle").agg(F.min("id").alias("hub"))
    areas = components(near.union(held.join(hubs, "shingle").filter("id <> hub").select("id", "hub").distinct()))

    parts = areas.groupBy("component").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    member = areas.join(parts, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    member = member.withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
    cell = F.xxhash64("component", F.least("own", "with"), F.greatest("own", "with"))
    member = member.select(cell.alias("cell"), "id")
    shingled = member.join(texts, member.id == texts.doc_id).select("cell", "id", "text").mapInArrow(_sets(width), "cell long, id long, shingles binary")
    links = shingled.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compared(percent), "a long, b long")
    classes = components(links)

    ids = first.join(classes, "id", "left").select(*content, F.coalesce("component", "id").alias("component_id"))
    return every.select("doc_id", *content).join(ids, content, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
