"""Landing raw extracts as typed tables.

Every source is read with an explicit schema. Parquet extracts are read with the
declared types, but for columns stored as text; those and text extracts (CSV, JSON) are read as strings and cast column by
column with ``try_cast``, so a value that cannot take its declared type sends its row
to quarantine with the column named in the reason, instead of failing the job or
silently becoming NULL. Rows without a key are quarantined too. Exact repeated rows
of keyed tables are loaded once; tables without a key keep their repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import KEYS, SCHEMAS, TABLE_NAMES
from . import sinks
from .tables import resolve_table_path


def _as_stored(field: T.StructField, stored: dict[str, T.DataType]) -> T.StructField:
    """The declared field, or the stored one if only one of the two is text: Parquet can't read one as the other."""
    own = stored.get(field.name, field.dataType)
    differs = (own == T.StringType()) != (field.dataType == T.StringType())
    return T.StructField(field.name, own if differs else field.dataType, True)


def read_raw(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    schema = SCHEMAS[name]
    if fmt == "parquet":
        path = resolve_table_path(spark, base, name)
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
        return spark.read.schema(T.StructType([_as_stored(f, stored) for f in schema.fields])).parquet(path)
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    reader = spark.read.schema(text)
    if fmt == "csv":
        return reader.option("header", "true").option("multiLine", "true").csv(f"{base.rstrip('/')}/{name}.csv")
    return reader.json(f"{base.rstrip('/')}/{name}.json")


def typed_with_reason(raw: DataFrame, name: str) -> DataFrame:
    """Cast every column to its declared type and add the first reason to quarantine."""
    schema = SCHEMAS[name]
    key = KEYS.get(name)
    cast_cols = []
    for f in schema.fields:
        src = F.col(f.name)
        same = raw.schema[f.name].dataType == f.dataType
        cast_cols.append((src if same else src.try_cast(f.dataType)).alias(f.name))
    typed = raw.select(*cast_cols, *[F.col(f.name).alias(f"__raw_{f.name}") for f in schema.fields])
    # A missing key, then the first column whose raw value did not take its type.
    exprs = []
    if key:
        exprs.append((F.col(f"__raw_{key}").isNull(), "no_key"))
    for f in schema.fields:
        if raw.schema[f.name].dataType != f.dataType:
            exprs.append((F.col(f"__raw_{f.name}").isNotNull() & F.col(f.name).isNull(), f"bad_{f.name}"))
    expr = F.lit(None).cast("string")
    for failed, label in reversed(exprs):
        expr = F.when(failed, label).otherwise(expr)
    return typed.withColumn("reason", expr)


def land_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet"):
    """(raw, loaded, quarantined) frames of one table; quarantined keeps raw text and reason."""
    raw = read_raw(spark, base, name, fmt)
    checked = typed_with_reason(raw, name)
    cols = [f.name for f in SCHEMAS[name].fields]
    loaded = checked.filter(F.col("reason").isNull()).select(*cols)
    if KEYS.get(name):
        loaded = loaded.dropDuplicates()
    quarantined = checked.filter(F.col("reason").isNotNull()).select(
        *[F.col(f"__raw_{c}").cast("string").alias(c) for c in cols], "reason")
    return raw, loaded, quarantined


def load_tables(spark: SparkSession, base: str, root: str, fmt: str = "parquet",
                names: list[str] | None = None) -> DataFrame:
    """Land every table under ``root`` and return per-table row counts.

    All typed tables and quarantine files are written as one committed version, so a
    rerun after a stop produces (and publishes) the same tables, never a mix.
    """
    names = names or TABLE_NAMES
    frames, raws = {}, {}
    for name in names:
        raw, loaded, quarantined = land_table(spark, base, name, fmt)
        frames[name] = loaded
        frames[f"quarantine/{name}"] = quarantined
        raws[name] = raw
    version = sinks.publish(spark, root, frames, key="tables")
    stats = []
    for name in names:
        loaded = spark.read.parquet(f"{root}/tables/{version}/{name}")
        quarantined = spark.read.parquet(f"{root}/tables/{version}/quarantine/{name}")
        row = table_counts(raws[name], loaded, quarantined, name)
        stats.append(row)
    return reduce(lambda a, b: a.unionByName(b), stats)


def table_counts(raw: DataFrame, loaded: DataFrame, quarantined: DataFrame, name: str) -> DataFrame:
    from ..operators.combine import side_by_side

    row = side_by_side(raw.agg(F.count("*").alias("rows_read")),
                       loaded.agg(F.count("*").alias("rows_loaded")),
                       quarantined.agg(F.count("*").alias("rows_quarantined")))
    return row.select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined")
