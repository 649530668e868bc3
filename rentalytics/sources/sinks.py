"""Writing results: tables, dated outputs and all-or-nothing publication.

Files are written by Spark's committers. For outputs that must appear whole or not at
all (several snapshots published together, a dated folder replaced on rerun) the data
is first written under a new version folder, and only then is an empty marker file
created under ``_commits``. Readers resolve the newest committed version, so a run
that stops half-way publishes nothing, and a rerun never exposes a partial folder.
Marker creation is a single-file create, which is atomic on HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SCHEMAS


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def written_at(spark: SparkSession, path: str) -> datetime | None:
    """When a file was last written (UTC), or None without such a file."""
    fs, p = file_system(spark, path)
    return datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000, timezone.utc) if fs.exists(p) else None


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.create(p, False).close()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None, **options) -> None:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def new_version() -> str:
    """A version name that sorts by creation time and is unique across runs."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, frames: dict[str, DataFrame], key: str = "current",
            fmt: str = "parquet", version: str | None = None, concurrent_writes: int = 4) -> str:
    """Write several frames as one version and commit it; returns the version name.

    Layout: ``root/<key>/<version>/<frame name>`` for data and
    ``root/_commits/<key>/<version>`` for the marker written after all data. The frames
    are independent, so up to ``concurrent_writes`` of them are written as concurrent
    Spark jobs; the marker is created only after every write has succeeded. Parquet files are compressed with zstd.
    """
    version = version or new_version()
    items = list(frames.items())

    def write(item):
        name, df = item
        write_table(df, f"{root}/{key}/{version}/{name}", fmt, **({"compression": "zstd"} if fmt == "parquet" else {}))

    if concurrent_writes > 1 and len(items) > 1:
        with ThreadPoolExecutor(max_workers=concurrent_writes) as pool:
            for _ in pool.map(write, items):
                pass
    else:
        for item in items:
            write(item)
    touch(spark, f"{root}/_commits/{key}/{version}")
    return version


def committed_version(spark: SparkSession, root: str, key: str = "current") -> str | None:
    names = [n for n in list_names(spark, f"{root}/_commits/{key}") if not n.startswith(".")]
    return names[-1] if names else None


def read_published(spark: SparkSession, root: str, name: str, key: str = "current",
                   fmt: str = "parquet", schema=None) -> DataFrame:
    version = committed_version(spark, root, key)
    if version is None:
        raise FileNotFoundError(f"nothing committed under {root}/_commits/{key}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root}/{key}/{version}/{name}")


# Text forms keep microseconds and surrounding spaces, and CSV writes NULL as \N so that
# it stays distinct from an empty string; both forms read back to the same rows.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": _MICROS, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "nullValue": "\\N"}
JSON_OPTIONS = {"timestampNTZFormat": _MICROS, "ignoreNullFields": "false"}


def _texts_changed(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, **options) -> None:
    """CSV with a header. A text that reads like the mark for NULL gets one more backslash."""
    marked = _texts_changed(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    write_table(marked, path, "csv", **CSV_OPTIONS, **options)


def write_forms(df: DataFrame, folder: str) -> None:
    """The same rows as Parquet, as CSV with a header, and as JSON keeping NULL fields.

    Both text forms are compressed with gzip, which Spark and most other tools read as they are. Each form
    reads ``df`` once more: pass persisted rows if they are costly.
    """
    write_table(df, f"{folder}/parquet", "parquet")
    write_csv(df, f"{folder}/csv", compression="gzip")
    write_table(df, f"{folder}/json", "json", compression="gzip", **JSON_OPTIONS)


def read_form(spark: SparkSession, path: str, form: str, schema=None) -> DataFrame:
    """Read back one form written by ``write_forms`` with the same options."""
    reader = spark.read.format(form)
    if schema is not None:
        reader = reader.schema(schema)
    options = CSV_OPTIONS if form == "csv" else JSON_OPTIONS if form == "json" else {}
    for k, v in options.items():
        reader = reader.option(k, v)
    rows = reader.load(path)
    if form == "csv":
        rows = _texts_changed(rows, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 1 << 30)).otherwise(c))
    return rows


def completed_partitions(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column=<value>`` folders under root whose write finished (_SUCCESS)."""
    done = []
    for name in list_names(spark, root):
        if name.startswith(f"{column}=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            done.append(name.split("=", 1)[1])
    return done


def typed_empty(spark: SparkSession, table: str) -> DataFrame:
    from ..functions.frames import literal_frame

    return literal_frame(spark, [], SCHEMAS[table])
