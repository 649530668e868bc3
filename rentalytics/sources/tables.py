"""Typed table loading.

``load_table`` reads one table with its declared schema. ``Tables`` is a lazy
catalog over a folder that holds one ``<name>.parquet`` per table; it also knows
which tables are absent, which the degraded report paths use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import OPTIONAL_TABLES, SCHEMAS


def table_path(base: str, name: str) -> str:
    """Where a table lives under ``base``: ``<name>.parquet`` (a file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def resolve_table_path(spark: SparkSession, base: str, name: str) -> str:
    """``<name>.parquet`` when present, else a folder named ``<name>`` (many part files)."""
    path = table_path(base, name)
    if _path_exists(spark, path):
        return path
    folder = f"{base.rstrip('/')}/{name}"
    return folder if _path_exists(spark, folder) else path


def table_stream(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as they arrive, read with the declared schema.

    ``source`` holds the table as ``<name>.parquet`` (a file or a folder of part files) or
    as a folder ``<name>``; a folder with neither is taken as the table's own landing folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = resolve_table_path(spark, source, name)
    if not _path_exists(spark, path):
        return reader.parquet(source)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared columns and types, in declared order."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(resolve_table_path(spark, base, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table_jdbc(spark: SparkSession, url: str, name: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read one table from a database with its declared columns and types.

    With a numeric ``partition_column`` (normally ``id``) and its bounds, the read is
    split into ``num_partitions`` range queries that run in parallel; without one the
    whole table comes through a single connection, which only suits small tables.
    """
    schema = SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    from ..functions.frames import literal_frame

    return literal_frame(spark, [], SCHEMAS[name])


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    return _path_exists(spark, resolve_table_path(spark, base, name))


class Tables:
    """Lazy catalog of the marketplace tables under one folder.

    ``t.payment`` returns the typed ``payment`` DataFrame. Frames may also be given
    directly (``Tables(spark, frames={...})``), which tests and streaming jobs use.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._absent: frozenset[str] = frozenset()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"table {name} was not given")
            if name in OPTIONAL_TABLES and not table_exists(self.spark, self.base, name):
                self._frames[name] = empty_table(self.spark, name)
            else:
                self._frames[name] = load_table(self.spark, self.base, name)
        return self._frames[name]

    def has(self, name: str) -> bool:
        if name in self._absent:
            return False
        if name in self._frames:
            return True
        if self.base is None:
            return False
        return table_exists(self.spark, self.base, name)

    def without(self, *names: str) -> "Tables":
        """A catalog in which the named tables count as absent."""
        left = Tables(self.spark, self.base, {n: df for n, df in self._frames.items() if n not in names})
        left._absent = self._absent | set(names)
        return left

    def replace(self, **frames: DataFrame) -> "Tables":
        """A catalog that shares this one's tables but with some replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged)
