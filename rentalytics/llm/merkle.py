"""Merkle trees over a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of one source, in order, are hashed in runs of 16, the runs' digests
again, and so on up to the source's root; the sources' roots go the same way up to the dataset's root. A row's proof is
the digests beside its way up: whoever holds a row, its proof and the root can tell whether the row was
altered, without reading any other row.

A row's rank written in base 16 is its way down the tree. So the last digit is grouped away first, which puts
up to 16 leaves into one array, then the next digit, which nests those arrays, until blocks of 4,096 leaves hold their
whole subtree. The blocks' roots are the leaves of the next pass. Going down again, exploding a
nested array hands each child its siblings; only whole blocks are ever joined to what lies above them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
DIGITS = 3
BLOCK = RUN**DIGITS


def digest_of(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text; `-` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that `node` and its proof lead to."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's run to the root's, each from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with their rank within `tree` from 0 and the tree's size, without any tree in one task.

    Rows are dealt by ranges of tree and order; a rank is the place within the range plus the rows of the tree in earlier ones.
    """
    keys = ["tree", *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = stored(dealt.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "ranges")
    ranges = dealt.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    ranges = ranges.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return dealt.join(ranges, ["tree", "range"]).select("tree", "size", (F.col("place") + F.col("shift")).alias("rank"), "node", "carried")


def _nodes(level: int) -> Column:
    """How many nodes the tree has so many levels above the leaves of this pass."""
    return F.ceil(F.col("size") / RUN**level)


def _nested(rows: DataFrame) -> DataFrame:
    """Blocks of up to 4,096 leaves, each with its subtree in nested arrays and the digest on top."""
    digits = [F.shiftright("rank", 4 * k).bitwiseAND(RUN - 1).cast("int").alias(f"digit{k}") for k in range(DIGITS)]
    level = rows.select("tree", "size", F.shiftright("rank", 4 * DIGITS).alias("block"), *digits, "node", "carried").repartition("tree", "block")
    below = "carried"
    for k in range(DIGITS):
        left = [f"digit{j}" for j in range(k + 1, DIGITS)]
        run = F.array_sort(F.collect_list(F.struct(f"digit{k}", "node", below)))
        level = level.groupBy("tree", "size", "block", *left).agg(run.alias("children"))
        digests = F.col("children")["node"]
        # A lone node is the top of its tree and is not hashed again.
        node = F.when(_nodes(k) == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
        level, below = level.withColumn("node", node), "children"
    return level


def _opened(blocks: DataFrame) -> DataFrame:
    """The leaves of the blocks, each with its proof: what it meets within the block, then the block's own proof."""
    kept = [c for c in blocks.columns if c not in ("children", "node", "proof", "block", "tree")]
    for k in reversed(range(DIGITS)):
        rows = blocks.select(*kept, "proof", F.col("children")["node"].alias("run"), F.posexplode("children").alias("at", "child"))
        step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("before"), F.array_join(F.slice("run", F.col("at") + 2, F.lit(RUN)), "").alias("after"))
        proof = F.when(_nodes(k) == 1, F.col("proof")).otherwise(F.concat(F.array(step), "proof"))
        blocks = rows.select(*kept, proof.alias("proof"), "child.*")
    return blocks.drop("size", "digit0")


def prove_rows(docs: DataFrame, columns: Sequence[str] = COLUMNS, source: str = "source", key: str = "doc_id", present: Mapping[str, Column] | None = None) -> DataFrame:
    """A proof for each row of `docs`: key, leaf, present_leaf, proof, subroot, root.

    Leaves are digests of `columns`, ordered by `key` within each `source` (null is a source of its own, the first); rows with equal
    keys follow by digest, null keys come first. `proof` is an array of (before, after), the joined digests on both sides of
    the way up, from the leaf to `root`; `subroot` is the root of the row's source. `present` names columns
    whose values to verify come from elsewhere, as column expressions; `present_leaf` is the digest with them: `fold` it
    with the proof and compare with the root. Repeated rows each have a leaf; other columns are ignored.
    """
    now = {**{c: F.col(c) for c in columns}, **(present or {})}
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), digest_of([F.col(c) for c in columns]).alias("node"), F.struct(F.col(key).alias("key"), digest_of(list(now.values())).alias("present")).alias("carried"))
    leaves = stored(leaves, "leaves")  # dealing by ranges reads its input twice
    rows = _ranked(leaves.withColumn("key", F.col("carried.key")), "key", "node")
    passes, joined = [], False
    while True:
        blocks = stored(_nested(rows), "blocks")
        passes.append(blocks)
        heads = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.struct("tree", "block").alias("carried"))
        if not heads.filter("size > 1").isEmpty():
            rows = heads
        elif not joined:  # one node is left of each source
            rows, joined, sources = _ranked(heads.select(F.lit("").alias("tree"), "node", "carried", F.col("tree").alias("key")), "key"), True, len(passes)
        else:
            break
    blocks = passes.pop().withColumn("proof", F.array().cast("array<struct<before:string,after:string>>")).withColumn("root", F.col("node"))
    while True:
        opened = _opened(blocks)
        if not passes:
            return opened.select(F.col("carried.key").alias(key), F.col("node").alias("leaf"), F.col("carried.present").alias("present_leaf"), "proof", "subroot", "root")
        if len(passes) == sources:
            opened = opened.withColumn("subroot", F.col("node"))
        above = opened.select("carried.*", *[c for c in opened.columns if c not in ("carried", "node")])
        blocks = passes.pop().join(above.hint("shuffle_hash"), ["tree", "block"])
