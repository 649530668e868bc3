"""Putting one-row results side by side without a cartesian product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into one row.

    The frames are stacked (each fills only its own columns) and folded by a single
    global aggregate, so the plan is a union and one aggregate, never a cross join.
    Column order follows the frames' order.
    """
    columns = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def attach_constants(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``rows``.

    The one row is packed into a struct and read as a scalar subquery: Spark computes
    it once and hands the value to every task, with no join of any kind.
    """
    packed = "__constants"
    value = one_row.select(F.struct(*one_row.columns).alias(packed)).scalar()
    return rows.withColumn(packed, value).select(
        *rows.columns, *[F.col(f"{packed}.{c}").alias(c) for c in one_row.columns])


# Rows that are small enough to be sent to every task.
FEW = 500_000


def if_few(rows: DataFrame, most: int = FEW):
    """What to apply to tables with at most one row for each of ``rows`` before a large table is joined with them.

    If there are few, every task gets them all and the large table stays where it is; Spark can't
    know that, as it judges filtered rows by the size of their table. Else nothing is changed. ``rows`` are counted at once.
    """
    return F.broadcast if rows.count() <= most else lambda table: table


# Buckets over which rows with a NULL lookup key are spread.
NULL_KEY_BUCKETS = 64


def left_lookup(left: DataFrame, right: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with NULL keys spread over many tasks.

    A NULL key never matches, but a plain shuffle join still sends every such row to the
    same partition; when a third of the rows lack the key (payments without a booking or
    vendor, vendors without cars) that one task would carry them all. The join also
    matches on a salt that is 0 for real keys and a hash bucket of ``spread_by`` for NULL
    keys, so those rows scatter while every real key still meets its lookup row.
    """
    salt = "__null_key_spread"
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(NULL_KEY_BUCKETS)) + 1
    spread = left.withColumn(salt, F.when(F.col(key).isNull(), bucket).otherwise(F.lit(0)))
    lookup = right.withColumn(salt, F.lit(0).cast("bigint"))
    return spread.join(lookup, [key, salt], "left").drop(salt)
