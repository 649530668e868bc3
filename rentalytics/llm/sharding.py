"""Shards of bounded size by extendible hashing.

A row's place follows from the bits of its hash. A shard is all rows whose hashes begin with
the same bits; it is split by one more bit only while it holds more bytes than allowed. So shards differ in
depth, and new rows change only the shards that they overfill.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

LIMIT = 64 << 20
SPARE = 4  # bits counted beyond those that shards of equal size would need
STEP = 12  # further bits where these do not suffice
WORDS = ("by_key", "by_row", "by_copy")


def _prefix(word: str, depth: Column | int) -> Column:
    """The first `depth` bits of a hash as text."""
    return F.substring(F.lpad(F.bin(F.col(word)), 64, "0"), F.lit(1), depth if isinstance(depth, Column) else F.lit(depth))


def _directory(rows: DataFrame, word: str, low: int, high: int, limit: int) -> DataFrame:
    """For each prefix of `high` bits: the fewest bits, from `low`, whose shard fits; null if none does."""
    cells = rows.groupBy("shard", _prefix(word, high).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn("bits", F.substring("cell", F.lit(1), F.col("depth")))
    fits = levels.groupBy("shard", "depth", "bits").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n")).filter((F.col("n_bytes") <= limit) | (F.col("n") == 1))
    found = levels.join(fits.select("shard", "depth", "bits"), ["shard", "depth", "bits"], "left_semi").groupBy("shard", "cell").agg(F.min("depth").alias("depth"))
    return cells.select("shard", "cell").join(found, ["shard", "cell"], "left")


def _hashed(rows: DataFrame, key: str, size: Column) -> DataFrame:
    """Each row as `row`, its bytes, and the hashes of its key and of all of it, which place it one after the other."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))])
    return rows.select(F.struct("*").alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("n_bytes"),
                       F.xxhash64(f"`{key}`").alias("by_key"), F.xxhash64(F.col(f"`{key}`"), content).alias("by_row"), F.lit("s").alias("at"))


def _directories(hashed: DataFrame, limit: int) -> list[tuple[str, int, DataFrame]]:
    """Hash, number of its bits, and depth of each shard by these bits; a later one serves those that earlier ones can't split."""
    counted = hashed.groupBy("n_bytes", "by_key", "by_row").agg(F.count("*").alias("copies")).withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    left = stored(counted.select("n_bytes", "by_key", "by_row", F.xxhash64("by_row", "copy").alias("by_copy"), F.lit("s").alias("shard")), "sizes")
    found = []
    for word in WORDS:
        low = 0
        while low < 64 and (total := left.agg(F.sum("n_bytes"), F.count("*")).first())[1]:
            need = math.ceil(math.log2(max(1, (total[0] or 0) / limit))) + SPARE if not low else low + STEP
            high = min(64, need)
            known = stored(_directory(left, word, low, high, limit), "directory")
            found.append((word, high, known))
            unsplit = known.filter("depth is null").select("shard", "cell")
            left = stored(left.withColumn("cell", _prefix(word, high)).join(unsplit, ["shard", "cell"]).drop("cell"), "sizes")
            low = high + (high == 64)
        left = left.withColumn("shard", F.concat("shard", _prefix(word, 64), F.lit(".")))
    return found


def _placed(hashed: DataFrame, directories: list[tuple[str, int, DataFrame]]) -> DataFrame:
    """`hashed` with the shard of each row. Directories are small; Spark broadcasts those that its size limit allows."""
    rows, now = hashed.withColumn("shard", F.lit(None).cast("string")), WORDS[0]
    for word, high, known in directories:
        if word != now:
            for passed in WORDS[WORDS.index(now) : WORDS.index(word)]:
                rows = rows.withColumn("at", F.concat("at", _prefix(passed, 64), F.lit(".")))
            now = word
            if word == "by_copy":
                number = F.row_number().over(Window.partitionBy("by_row").orderBy("by_row"))
                rows = rows.withColumn("by_copy", F.xxhash64("by_row", number.cast("long")))
        # Rows that have a shard look for a cell that no directory holds.
        cell = F.concat(_prefix(word, high), F.when(F.col("shard").isNull(), "").otherwise("-"))
        rows = rows.withColumn("cell", cell).join(known.withColumnRenamed("shard", "at"), ["at", "cell"], "left")
        rows = rows.withColumn("shard", F.coalesce("shard", F.concat("at", _prefix(word, F.col("depth"))))).drop("cell", "depth")
    return rows.withColumn("shard", F.coalesce("shard", "at"))


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int = LIMIT) -> DataFrame:
    """One row for each row of `rows`: its key, n_bytes and shard (s and the bits of its hash).

    Every shard holds at most `limit` bytes as `size` counts them (null counts 0), except a shard of one row that is
    larger by itself. Shards follow the hash of `key`; rows of one key that exceed the limit together are parted
    by the hash of the whole row, and equal rows by their number, marked by a dot in the shard's
    name. An empty table gives no shards.
    """
    hashed = _hashed(rows, key, size)
    return _placed(hashed, _directories(hashed, limit)).select(F.col(f"row.`{key}`").alias(key), "n_bytes", "shard")


def write_shards(rows: DataFrame, key: str, size: Column, path: str, limit: int = LIMIT) -> DataFrame:
    """Write whole rows as Parquet to one folder for each shard under the new folder `path`, and read them back.

    Shards are those of `assign_shards`. They are told by a further column `shard`, or `shard_` and so on where `rows` has
    one of this name. Each shard is written by one task as one file.
    """
    name, taken = "shard", {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    hashed = _hashed(rows, key, size)
    placed = _placed(hashed, _directories(hashed, limit)).select("row.*", F.col("shard").alias(name))
    tasks = max(1, math.ceil(2 * (rows.agg(F.sum(size.cast("long"))).first()[0] or 0) / limit))
    placed.repartition(tasks, name).write.partitionBy(name).parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
