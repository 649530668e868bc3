"""Applying change requests as they arrive.

The request table is read as a file stream. Each micro-batch is applied to the current
snapshots of the tables it changes, in seq order, with the same rules as the bulk jobs
(``operators.changes``); the next snapshots of the tables the batch touches and the
batch's decisions are then published together as one version named after the batch.
A small manifest per version says where each table's current snapshot lives, so tables
a batch does not touch are not rewritten. A retried batch rewrites the same version,
and the checkpoint keeps committed batches from being applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..schemas import SCHEMAS
from ..sources import sinks
from ..functions.frames import literal_frame
from ..sources.tables import Tables, resolve_table_path, table_stream

STATE_TABLES = ["vendor_car_listings", "vendor_cars", "subscriptions", "account_transactions",
                "payment_tracker"]
STATE_KEY = "state"


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


# Which request kinds change which snapshot.
TOUCHED_BY = {
    "vendor_car_listings": {"listing_end_date"},
    "vendor_cars": {"listing_end_date"},
    "subscriptions": {"subscription_end_date"},
    "account_transactions": {"new_transaction", "delete_transaction"},
    "payment_tracker": {"payout"},
}
MANIFEST_SCHEMA = "name string, path string"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    return [v for v in sinks.list_names(spark, f"{root}/_commits/{STATE_KEY}") if not v.startswith(".")]


def manifest(spark: SparkSession, root: str, version: str) -> dict[str, str]:
    """Where each state table's snapshot of a version lives (a handful of rows)."""
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/{STATE_KEY}/{version}/_manifest").collect()
    return {r["name"]: r["path"] for r in rows}


def current_paths(spark: SparkSession, root: str, before_batch: int) -> dict[str, str]:
    """Snapshot paths as of the last batch committed before ``before_batch``; empty at start."""
    done = [v for v in committed_versions(spark, root) if v < batch_version(before_batch)]
    return manifest(spark, root, done[-1]) if done else {}


def current_tables(spark: SparkSession, base: str, root: str, before_batch: int) -> Tables:
    """Snapshots as of the last batch committed before ``before_batch`` (else the extracts)."""
    t = Tables(spark, base)
    paths = current_paths(spark, root, before_batch)
    return t.replace(**{n: spark.read.schema(SCHEMAS[n]).parquet(p) for n, p in paths.items()})


def applied_decisions(requests: DataFrame, rejected: list[DataFrame]) -> DataFrame:
    """Each request's outcome as applied: accepted, or its step's first failing reason."""
    from functools import reduce

    reasons = reduce(lambda a, b: a.unionByName(b), [r.select("seq", "reason") for r in rejected])
    known = F.coalesce(F.col("kind").isin(*changes.KINDS), F.lit(False))
    out = requests.select("seq", "kind").join(reasons, "seq", "left").withColumn(
        "reason", F.when(~known, F.lit("unknown_kind")).otherwise(F.col("reason")))
    return out.select("seq", "kind", F.col("reason").isNull().alias("accepted"), "reason")


class ChangeApplier:
    """foreachBatch handler applying one micro-batch of change requests."""

    def __init__(self, base: str, root: str, as_of, now):
        self.base, self.root, self.as_of, self.now = base, root, as_of, now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_version(batch_id)
        if version in committed_versions(spark, self.root):
            return  # readers may be using it: a batch that comes again changes nothing
        t = current_tables(spark, self.base, self.root, batch_id)
        requests = batch.select(*[f.name for f in SCHEMAS["change_requests"].fields])
        kinds = {r["kind"] for r in requests.select("kind").filter(F.col("kind").isin(*changes.KINDS)).distinct().collect()}
        listings, edited, r1 = changes.set_listing_end_dates(t.vendor_car_listings, requests, self.as_of, self.now)
        cars = changes.reactivate_cars(t.vendor_cars, edited, self.now)
        subs, r2 = changes.set_subscription_end_dates(t.subscriptions, requests, self.as_of, self.now)
        created = "__created_seq"
        ledger, r3 = changes.append_transactions(t.account_transactions, requests, self.now, created)
        ledger, r4 = changes.soft_delete_transactions(ledger, requests, self.now, created)
        trackers, r5 = changes.upsert_payouts(t.payment_tracker, t.payment, t.gateway_responses, requests)
        commands, r6 = changes.resolve_payees(
            changes.requested_payout_rows(t.payment, t.car_bookings, requests), requests)
        decisions = applied_decisions(requests, [r1, r2, r3, r4, r5, r6])
        snapshots = {"vendor_car_listings": listings, "vendor_cars": cars, "subscriptions": subs,
                     "account_transactions": ledger, "payment_tracker": trackers}
        folder = f"{self.root}/{STATE_KEY}/{version}"
        paths = current_paths(spark, self.root, batch_id)
        for name, df in snapshots.items():
            if TOUCHED_BY[name] & kinds:
                sinks.write_table(df, f"{folder}/{name}")
                paths[name] = f"{folder}/{name}"
            elif name not in paths:
                paths[name] = resolve_table_path(spark, self.base, name)
        for name, df in (("payout_commands", commands), ("decisions", decisions)):
            sinks.write_table(df, f"{folder}/{name}")
        sinks.write_table(literal_frame(spark, sorted(paths.items()), MANIFEST_SCHEMA), f"{folder}/_manifest",
                          "json")
        sinks.touch(spark, f"{self.root}/_commits/{STATE_KEY}/{version}")


def start_change_stream(spark: SparkSession, base: str, source: str, root: str, as_of, now,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = table_stream(spark, source, "change_requests", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ChangeApplier(base, root, as_of, now)).option(
        "checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every request's decision across all committed batches: seq, kind, accepted, reason."""
    versions = [v for v in sinks.list_names(spark, f"{root}/_commits/{STATE_KEY}") if not v.startswith(".")]
    schema = "seq bigint, kind string, accepted boolean, reason string"
    if not versions:
        from ..functions.frames import literal_frame

        return literal_frame(spark, [], schema)
    paths = [f"{root}/{STATE_KEY}/{v}/decisions" for v in versions]
    return spark.read.schema(schema).parquet(*paths)


def read_state(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current snapshot of one state table after the last committed batch."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed batch under {root}")
    return spark.read.schema(SCHEMAS[name]).parquet(manifest(spark, root, versions[-1])[name])
