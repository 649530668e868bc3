"""Jobs that write: the ledger table, dated publications, backfills and change snapshots.

Every job takes an output root (a folder on shared storage) and returns the written
result read back, so that callers see exactly what downstream readers will see.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import literal_frame

from ..functions.columns import as_date
from ..operators import accounts, approx, audits, changes, customers, daily, fleet, payouts, summary
from ..operators.combine import side_by_side
from ..session import work_root
from ..settings import REPORT_HOUR, REPORT_ZONE
from ..sources import sinks
from ..sources.tables import Tables
from ..streaming import changes as change_stream


# --- Clean payment snapshot ---------------------------------------------------------------

def write_clean_payments(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Publish the payment extract with exact repeated rows removed, one row per id."""
    from ..operators.payments import dedupe_payments

    clean = dedupe_payments(Tables(spark, base).payment)
    sinks.publish(spark, root, {"payment": clean}, key="clean_payments")
    return sinks.read_published(spark, root, "payment", key="clean_payments")


# --- Payout ledger -------------------------------------------------------------------------

def build_payout_ledger(spark: SparkSession, base: str, root: str, before=None) -> DataFrame:
    """Compute the payout ledger once and publish it as a table for later jobs.

    With ``before``, only payments created before that day, or at an unknown time, are in it.
    """
    t = Tables(spark, base)
    if before is not None:
        t = t.replace(payment=t.payment.filter(F.col("created_on").isNull() | (F.col("created_on") < F.lit(as_date(before)))))
    ledger = payouts.payout_ledger(t)
    sinks.publish(spark, root, {"payout_ledger": ledger}, key="payout_ledger")
    return sinks.read_published(spark, root, "payout_ledger", key="payout_ledger")


def refresh_payout_ledger(t: Tables, root: str) -> DataFrame:
    """Bring the ledger stored under ``root`` up to date with the payments and payout records of ``t``.

    The next ledger is written beside the stored one and committed when it is whole, so readers see one or the other.
    Its column ``change`` tells what became of each row: new, changed or same.
    """
    spark = t.spark
    ledger = sinks.read_published(spark, root, "payout_ledger", key="payout_ledger")
    work_root(spark)
    unlisted = payouts.unlisted_payments(t.payment, ledger).checkpoint()  # read for their orders and for their rows
    affected = payouts.affected_rows(t, ledger).checkpoint()  # counted and joined
    sinks.publish(spark, root, {"payout_ledger": payouts.refreshed_ledger(t, ledger, unlisted, affected)}, key="payout_ledger")
    return sinks.read_published(spark, root, "payout_ledger", key="payout_ledger")


def publish_payout_ledger(spark: SparkSession, base: str, root: str, day) -> DataFrame:
    """Publish the ledger for a day as Parquet, CSV (with header) and JSON (explicit nulls).

    Rows are written newest payment first (created_on, then id, descending). The three
    forms are written under a new version and committed together; a rerun for the same
    day commits a newer version, so readers never see a partly written day.
    """
    d = as_date(day).isoformat()
    ordered = payouts.payout_ledger(Tables(spark, base), newest_first=True)
    ordered = ordered.persist()  # computed and sorted once for the three forms
    key = f"day={d}"
    version = sinks.new_version()
    try:
        sinks.write_forms(ordered, f"{root}/{key}/{version}")
    finally:
        ordered.unpersist()
    sinks.touch(spark, f"{root}/_commits/{key}/{version}")
    return read_payout_ledger_day(spark, root, day, ordered.schema)


def read_payout_ledger_day(spark: SparkSession, root: str, day, schema=None, form: str = "parquet"):
    d = as_date(day).isoformat()
    version = sinks.committed_version(spark, root, f"day={d}")
    if version is None:
        raise FileNotFoundError(f"no published ledger for {d}")
    return sinks.read_form(spark, f"{root}/day={d}/{version}/{form}", form, schema)


# --- Sales report ----------------------------------------------------------------------------

def due_report_day(now_utc, zone: str = REPORT_ZONE, hour: int = REPORT_HOUR) -> _dt.date | None:
    """The report day whose scheduled run time (``hour`` o'clock in ``zone``) has passed.

    Returns today (in the zone) once its run time is reached, else None; an outside
    scheduler calls ``run_sales_report`` when this is not None and the day has no output.
    """
    now = now_utc if isinstance(now_utc, _dt.datetime) else _dt.datetime.fromisoformat(str(now_utc))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    local = now.astimezone(ZoneInfo(zone))
    return local.date() if local.hour >= hour else None


def run_sales_report(spark: SparkSession, base: str, root: str, now_utc,
                     zone: str = REPORT_ZONE) -> DataFrame:
    """Compute the sales report for ``now_utc`` and write it under its report day.

    A rerun for the same day commits a newer version once it is whole; until then, and if it stops
    half-way, readers get the earlier one.
    """
    today = summary.report_today(now_utc, zone)
    report = summary.sales_report(Tables(spark, base), now_utc, zone)
    sinks.publish(spark, root, {"sales_report": report.coalesce(1)}, key=f"report_day={today.isoformat()}")
    return read_sales_report(spark, root, today)


def read_sales_report(spark: SparkSession, root: str, day) -> DataFrame:
    """The newest complete sales report of a day."""
    return sinks.read_published(spark, root, "sales_report", key=f"report_day={as_date(day).isoformat()}").orderBy(
        F.when(F.col("label") == summary.YESTERDAY_LABEL, 0).otherwise(1))


def sales_report_backfill(spark: SparkSession, base: str, root: str, start, end) -> DataFrame:
    """Recompute the report rows of every report day in a range, one output per day.

    Written with dynamic partition overwrite, so a rerun replaces only its own days.
    """
    rows = summary.sales_report_backfill(Tables(spark, base), start, end)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "report_day").parquet(root)
    lo, hi = as_date(start), as_date(end)
    back = spark.read.parquet(root).filter(F.col("report_day").between(F.lit(lo), F.lit(hi)))
    return back.select("report_day", "label", "from_date", "to_date", "total_new_users",
                       "total_new_vendors", "total_bookings", "total_revenue")


# --- Day-wise backfill ----------------------------------------------------------------------

def month_starts(start, end) -> list[_dt.date]:
    lo, hi = as_date(start), as_date(end)
    months, m = [], lo.replace(day=1)
    while m <= hi:
        months.append(m)
        m = (m + _dt.timedelta(days=32)).replace(day=1)
    return months


def day_wise_backfill(spark: SparkSession, base: str, root: str, start, end,
                      refresh: bool = False) -> DataFrame:
    """Backfill the day-wise report into one folder per calendar month, resumably.

    Months whose folder finished writing after the month had ended are kept. The other months are computed in
    one pass over the tables; the (small, one row per day) result is checkpointed to
    the shared checkpoint folder so the month writes do not recompute it, and each
    month is then written whole. A stopped run leaves months without a success marker,
    and the next run recomputes exactly those. ``refresh`` recomputes every month of
    the range, e.g. after late payments changed earlier booking days.
    """
    lo, hi = as_date(start), as_date(end)
    def complete(month: _dt.date) -> bool:
        written = sinks.written_at(spark, f"{root}/month={month:%Y-%m}/_SUCCESS")
        return written is not None and written.date() >= (month + _dt.timedelta(days=32)).replace(day=1)

    todo = [m for m in month_starts(lo, hi) if refresh or not complete(m)]
    if todo:
        work_root(spark)
        # Whole months, whatever part of them is asked for: a marked month is complete.
        span_hi = (todo[-1] + _dt.timedelta(days=32)).replace(day=1) - _dt.timedelta(days=1)
        report = daily.day_wise_analytics(Tables(spark, base), todo[0], span_hi)
        report = report.withColumn("month", F.date_format("date", "yyyy-MM")).checkpoint()
        for m in todo:
            key = m.strftime("%Y-%m")
            month_rows = report.filter(F.col("month") == key).drop("month")
            sinks.write_table(month_rows.coalesce(1), f"{root}/month={key}")
    return read_day_wise_backfill(spark, root, lo, hi)


def read_day_wise_backfill(spark: SparkSession, root: str, start, end) -> DataFrame:
    lo, hi = as_date(start), as_date(end)
    months = [m for m in sinks.completed_partitions(spark, root, "month")]
    paths = [f"{root}/month={m}" for m in months]
    schema = "date date, total_bookings bigint, total_users bigint, total_vendors bigint, " \
             "total_revenue decimal(38,2), total_profit decimal(38,2), deleted_users bigint, " \
             "deleted_vendors bigint"
    if not paths:
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths).filter(
        F.col("date").between(F.lit(lo), F.lit(hi)))


# --- Change snapshots ------------------------------------------------------------------------

def apply_listing_end_dates(spark: SparkSession, base: str, root: str, as_of, now) -> dict:
    """Publish the next listings and cars together with the rejected requests."""
    t = Tables(spark, base)
    listings, edited, rejected = changes.set_listing_end_dates(
        t.vendor_car_listings, t.change_requests, as_of, now)
    cars = changes.reactivate_cars(t.vendor_cars, edited, now)
    sinks.publish(spark, root, {"vendor_car_listings": listings, "vendor_cars": cars,
                                "rejected": rejected}, key="listing_end_dates")
    return {n: sinks.read_published(spark, root, n, key="listing_end_dates")
            for n in ("vendor_car_listings", "vendor_cars", "rejected")}


def apply_subscription_end_dates(spark: SparkSession, base: str, root: str, as_of, now) -> dict:
    t = Tables(spark, base)
    subs, rejected = changes.set_subscription_end_dates(t.subscriptions, t.change_requests, as_of, now)
    sinks.publish(spark, root, {"subscriptions": subs, "rejected": rejected},
                  key="subscription_end_dates")
    return {n: sinks.read_published(spark, root, n, key="subscription_end_dates")
            for n in ("subscriptions", "rejected")}


def apply_new_transactions(spark: SparkSession, base: str, root: str, now) -> dict:
    t = Tables(spark, base)
    ledger, rejected = changes.append_transactions(t.account_transactions, t.change_requests, now)
    sinks.publish(spark, root, {"account_transactions": ledger, "rejected": rejected},
                  key="new_transactions")
    return {n: sinks.read_published(spark, root, n, key="new_transactions")
            for n in ("account_transactions", "rejected")}


def apply_transaction_deletes(spark: SparkSession, base: str, root: str, now) -> dict:
    t = Tables(spark, base)
    ledger, rejected = changes.soft_delete_transactions(t.account_transactions, t.change_requests, now)
    sinks.publish(spark, root, {"account_transactions": ledger, "rejected": rejected},
                  key="transaction_deletes")
    return {n: sinks.read_published(spark, root, n, key="transaction_deletes")
            for n in ("account_transactions", "rejected")}


def resolve_payout_requests(spark: SparkSession, base: str, root: str) -> dict:
    t = Tables(spark, base)
    commands, rejected = changes.resolve_payees(
        changes.requested_payout_rows(t.payment, t.car_bookings, t.change_requests), t.change_requests)
    sinks.publish(spark, root, {"commands": commands, "rejected": rejected}, key="payout_requests")
    return {n: sinks.read_published(spark, root, n, key="payout_requests")
            for n in ("commands", "rejected")}


def apply_payouts(spark: SparkSession, base: str, root: str) -> dict:
    t = Tables(spark, base)
    trackers, rejected = changes.upsert_payouts(t.payment_tracker, t.payment, t.gateway_responses,
                                                t.change_requests)
    sinks.publish(spark, root, {"payment_tracker": trackers, "rejected": rejected}, key="payouts")
    return {n: sinks.read_published(spark, root, n, key="payouts")
            for n in ("payment_tracker", "rejected")}


def day_close_figures(t, as_of, stage: str) -> DataFrame:
    """One row: the cash position, and the cars and vendors active on as_of."""
    row = side_by_side(accounts.account_summary(t), fleet.active_fleet(t, as_of))
    return row.select(F.lit(stage).alias("stage"), "*")


def apply_all_requests(t: Tables, root: str, as_of, now) -> Tables:
    """The tables after every queued change request; their next snapshots are committed together under ``root``."""
    change_stream.ChangeApplier(t.base, root, as_of, now)(t.change_requests, 0)
    return t.replace(**{name: change_stream.read_state(t.spark, root, name) for name in change_stream.STATE_TABLES})


def end_of_day_close(spark: SparkSession, base: str, root: str, as_of, now) -> DataFrame:
    """Apply every queued change request; figures of the tables before and after, one row each.

    The extracts stay as they are: the next snapshots and all decisions are written under
    ``root`` and committed together, so running again, there or elsewhere, gives the same result.
    """
    before = Tables(spark, base)
    after = apply_all_requests(before, root, as_of, now)
    return day_close_figures(before, as_of, "before").unionByName(day_close_figures(after, as_of, "after"))


def audit_references(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Write the dangling rows of each reference and return the report over them."""
    t = Tables(spark, base)
    rows = audits.dangling_rows(t)
    sinks.publish(spark, root, rows, key="dangling")
    written = {name: sinks.read_published(spark, root, name, key="dangling", schema=df.schema) for name, df in rows.items()}
    return audits.dangling_reference_audit(t, written)


# --- Settlement, erasure and stored summaries ----------------------------------------------

SETTLED_COLUMNS = ["payment_id", "booking_id", "vendor_id", "vendor_name", "gateway_payment_amount", "booking_status",
                   "booking_end_date", "payment_tracker_id"]


def settlement_run(t: Tables, root: str, as_of) -> DataFrame:
    """Pay the vendors' open payments of trips that ended before a day; figures per vendor.

    Writes the transfers as CSV, one line per payment, the next payout records, and the payments held back with
    the reason, and commits them together under the key ``settlement``. A run on the next payout
    records finds these payments settled.
    """
    work_root(t.spark)
    ledger = payouts.payout_ledger(t, columns=SETTLED_COLUMNS)
    rows = payouts.open_payments(ledger, as_of).checkpoint()  # decided once for all outputs
    paid, held = rows.filter("held is null"), rows.filter("held is not null")
    version = sinks.new_version()
    transfers = paid.select("vendor_id", "vendor_name", "payment_id", "booking_id", F.col("payable").alias("amount"))
    sinks.write_csv(transfers.sort("vendor_id", "payment_id"), f"{root}/settlement/{version}/transfers")
    outputs = {"payment_tracker": changes.record_settlement(t.payment_tracker, paid),
               "held_payments": held.select("payment_id", "booking_id", "vendor_id", "payable", F.col("held").alias("reason"))}
    sinks.publish(t.spark, root, outputs, key="settlement", version=version)
    return payouts.settlement_summary(rows)


def erase_deleted_people(t: Tables, root: str, before) -> Tables:
    """The tables without personal data of people deleted before a day; all next snapshots are committed together."""
    sinks.publish(t.spark, root, customers.erase_deleted_people(t, before), key="erasure")
    return t.replace(**{name: sinks.read_published(t.spark, root, name, key="erasure") for name in customers.PERSONAL})


def store_customer_summaries(t: Tables, root: str, start, end) -> None:
    """Add or replace the stored customer summaries of the days from start to end.

    Every call writes a version of its own and leaves all files before it as they are; readers take the
    newest summary of each day.
    """
    summaries = approx.customer_summaries(t.payment, t.car_bookings, start, end)
    sinks.write_table(summaries, f"{root}/customers/version={sinks.new_version()}", mode="errorifexists")


def read_customer_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored summary of each day."""
    versions = spark.read.schema("day date, customers binary, version string").parquet(f"{root}/customers")
    return versions.groupBy("day").agg(F.max_by("customers", "version").alias("customers"))


# --- Statement exports -------------------------------------------------------------------

def export_statement(spark: SparkSession, statement: DataFrame, root: str, name: str, day) -> str:
    """Write a statement as dated CSV with a header row, committed whole.

    The statement is globally ordered (details in trip order, total last), so Spark
    writes it as range-ordered part files: reading them in name order gives the rows in
    statement order, and no single task has to hold the whole statement.
    """
    d = as_date(day).isoformat()
    key = f"{name}/day={d}"
    version = sinks.new_version()
    path = f"{root}/{key}/{version}"
    sinks.write_csv(statement, path)
    sinks.touch(spark, f"{root}/_commits/{key}/{version}")
    return path


def exported_statement(spark: SparkSession, statement: DataFrame, root: str, name: str, day) -> DataFrame:
    """Export a statement and return its rows in order; as they are stored already, they aren't stored again."""
    export_statement(spark, statement, root, name, day)
    return statement
