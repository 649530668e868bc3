"""Streaming jobs over arriving payment rows.

Both jobs read the payment extract folder as a file stream with the declared schema
and keep their progress in a checkpoint, so a stopped job resumes where it left off
and never processes a committed batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import literal_frame

from ..functions.columns import within_days
from ..operators import daily
from ..operators.payments import successful_payments
from ..schemas import SCHEMAS
from ..sources import sinks
from ..sources.tables import Tables, table_stream


def ingest_payments(spark: SparkSession, source: str, table: str, checkpoint: str,
                    available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Land arriving payment rows into a table with one row per payment id.

    Deduplication keeps every id seen so far in the streaming state store (with no
    watermark, because a repeat may arrive arbitrarily late and late rows are never
    dropped). The file sink and the checkpoint make each batch land exactly once, so
    restarts neither lose nor double rows. On a cluster, run with the RocksDB state
    store so the id set lives on local disk rather than in executor memory.
    """
    stream = table_stream(spark, source, "payment", max_files_per_trigger).dropDuplicates(["id"])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["payment"]).parquet(table)


MATCHED = "payment_id bigint, booking_id bigint, amount decimal(18,2), price decimal(18,2), day date, month string"
WAITING = "payment_id bigint, booking_id bigint, amount decimal(18,2)"
FIGURES = "day date, total_bookings bigint, total_revenue decimal(38,2), total_profit decimal(38,2)"


def _with_bookings(payments: DataFrame, t: Tables) -> DataFrame:
    """Payments with price and creation day of their booking; NULL ``found`` marks a missing booking."""
    bookings = t.car_bookings.select(F.col("id").alias("booking_id"), "price", "created_on", F.lit(True).alias("found"))
    return payments.join(bookings, "booking_id", "left").withColumn("day", F.to_date("created_on"))


def _per_day(payments: DataFrame) -> DataFrame:
    """Booking figures per day and month; a payment that is stored twice counts once."""
    per_booking = payments.dropDuplicates(["payment_id"]).groupBy("month", "day", "booking_id").agg(
        F.sum("amount").alias("revenue"), F.first("price").alias("price"))
    return per_booking.groupBy("month", "day").agg(
        F.count("*").alias("total_bookings"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.coalesce("price", F.lit(0))), F.lit(0)).cast("decimal(38,2)").alias("total_profit"))


def _waiting(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Payments whose booking had not landed by the last batch (or the last one before a batch)."""
    batches = [int(n.split("=")[1]) for n in sinks.list_names(spark, f"{root}/waiting") if n.startswith("batch=")]
    batches = [b for b in batches if before is None or b < before]
    if not batches:
        return literal_frame(spark, [], WAITING)
    return spark.read.schema(WAITING).parquet(f"{root}/waiting/batch={max(batches)}")


class DayWiseUpdater:
    """foreachBatch handler that keeps per-day booking figures current.

    Each batch of successful payments is joined to the bookings as they are now and stored
    under its own batch folder, partitioned by the booking-creation month (a retried
    batch rewrites the same folder). Payments whose booking has not landed yet wait and
    are joined again with every batch. Only the months the batch touches are then
    recomputed from every stored payment of those months, and replaced in the per-day
    table. A late payment therefore updates the day its booking was created.
    """

    def __init__(self, t: Tables, root: str, start, end):
        self.t, self.root, self.start, self.end = t, root, start, end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = successful_payments(batch).filter(F.col("booking_id").isNotNull()).select(
            F.col("id").alias("payment_id"), "booking_id", "amount")
        # A new catalog reads the booking files that are there now.
        joined = _with_bookings(fresh.union(_waiting(spark, self.root, batch_id)), Tables(spark, self.t.base))
        (joined.filter("found is null").select("payment_id", "booking_id", "amount")
         .write.mode("overwrite").parquet(f"{self.root}/waiting/batch={batch_id}"))
        matched = joined.filter(within_days("created_on", self.start, self.end)).select(
            "payment_id", "booking_id", "amount", "price", "day", F.date_format("day", "yyyy-MM").alias("month"))
        batch_path = f"{self.root}/payments/batch_id={batch_id}"
        matched.write.mode("overwrite").partitionBy("month").parquet(batch_path)
        # The touched months are bounded by the report's calendar, not by the data.
        months = [r["month"] for r in spark.read.schema(MATCHED).parquet(batch_path).select("month").distinct().collect()]
        if not months:
            return
        per_day = _per_day(spark.read.schema(MATCHED).parquet(f"{self.root}/payments").filter(F.col("month").isin(months)))
        (per_day.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(f"{self.root}/daily"))


def streaming_day_wise_analytics(spark: SparkSession, base: str, source: str, root: str, start, end,
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = None):
    """Start the job that keeps the day-wise booking figures current; returns the query."""
    t = Tables(spark, base)
    stream = table_stream(spark, source, "payment", max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(DayWiseUpdater(t, root, start, end))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_day_wise(spark: SparkSession, base: str, root: str, start, end) -> DataFrame:
    """The day-wise report from the streamed booking figures and the current snapshots."""
    t = Tables(spark, base)
    figures = literal_frame(spark, [], FIGURES)
    if sinks.path_exists(spark, f"{root}/daily"):
        figures = spark.read.parquet(f"{root}/daily").select(figures.columns)
    # Bookings that landed after the last batch: none of their payments is in the figures yet.
    landed = _with_bookings(_waiting(spark, root), t).filter(within_days("created_on", start, end))
    landed = _per_day(landed.withColumn("month", F.date_format("day", "yyyy-MM"))).select(figures.columns)
    sums = [F.sum(c).cast(figures.schema[c].dataType).alias(c) for c in figures.columns[1:]]
    figures = figures.union(landed).groupBy("day").agg(*sums)
    signups = daily.daily_registrations(t.users, t.user_roles, start, end)
    deletions = daily.daily_deletions(t.deleted_accounts, t.user_roles, start, end)
    spine = daily.calendar(spark, start, end, "day")
    joined = (spine.join(figures, "day", "left").join(signups, "day", "left")
              .join(deletions, "day", "left"))
    return joined.select(
        F.col("day").alias("date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c) for c, dtype in daily.DAY_WISE_MEASURES])
