"""Runnable reports over a folder of marketplace tables.

Each function takes a session and the folder that holds one ``<table>.parquet`` per
table, and returns the report as a DataFrame. Parameters default to an example
run of the report (its example dates); callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (accounts, approx, audits, changes, customers, daily, fleet, payments, payouts,
                         statements, subscriptions, summary)
from ..session import job_folder, work_root
from ..settings import REPORT_ZONE
from ..sources import gateway, landing
from ..sources.tables import Tables
from ..streaming import changes as change_stream
from ..streaming import payments as payment_stream
from . import fallback, jobs

EXAMPLE_RANGE = ("2025-01-01", "2025-03-31")
EXAMPLE_AS_OF = "2025-06-30"


def tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def successful_payments(spark: SparkSession, base: str) -> DataFrame:
    return payments.successful_payments(tables(spark, base).payment)


def payments_in_date_range(spark: SparkSession, base: str, start="2025-03-01",
                           end="2025-03-31") -> DataFrame:
    out = payments.payments_in_date_range(tables(spark, base).payment, start, end)
    return out.select("id", "booking_id", "vendor_id", "amount", "status", "created_on",
                      "row_status")


def dedupe_payments(spark: SparkSession, base: str) -> DataFrame:
    return payments.dedupe_payments(tables(spark, base).payment)


def clean_payment_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Write the deduplicated payment snapshot as a table and read it back."""
    return jobs.write_clean_payments(spark, base, job_folder(spark, "clean_payments", fresh=True))


def paid_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return payments.paid_bookings(t.payment, t.car_bookings)


def primary_role(spark: SparkSession, base: str) -> DataFrame:
    return payments.primary_role(tables(spark, base).user_roles)


def daily_registrations(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                        end=EXAMPLE_RANGE[1]) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_registrations(t.users, t.user_roles, start, end)


def daily_booking_revenue(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                          end=EXAMPLE_RANGE[1]) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_booking_revenue(t.payment, t.car_bookings, start, end)


def daily_deletions(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                    end=EXAMPLE_RANGE[1]) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_deletions(t.deleted_accounts, t.user_roles, start, end)


def fill_days(spark: SparkSession, base: str, start="2025-02-01", end="2025-03-31") -> DataFrame:
    return daily.filled_payment_days(tables(spark, base), start, end)


def day_wise_analytics(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                       end=EXAMPLE_RANGE[1]) -> DataFrame:
    return daily.day_wise_analytics(tables(spark, base), start, end)


def day_wise_totals(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                    end=EXAMPLE_RANGE[1]) -> DataFrame:
    return daily.day_wise_totals(daily.day_wise_analytics(tables(spark, base), start, end))


def day_wise_preset(spark: SparkSession, base: str, preset="last_30_days",
                    anchor="2025-03-31") -> DataFrame:
    return daily.day_wise_preset(tables(spark, base), preset, anchor)


def daily_bookings_series(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF,
                          days=14) -> DataFrame:
    return daily.daily_bookings_series(tables(spark, base), as_of, days)


def daily_earnings_series(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF,
                          days=14) -> DataFrame:
    return daily.daily_earnings_series(tables(spark, base), as_of, days)


# --- All-time KPIs and sales figures -------------------------------------------------



EXAMPLE_NOW_UTC = "2025-06-30 19:00:00"
EXAMPLE_PERIODS = [("Q1", "2025-01-01", "2025-03-31"), ("March", "2025-03-01", "2025-03-31"),
                   ("Empty", "2025-04-10", "2025-04-01")]


def booking_totals(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return summary.booking_totals(t.payment, t.car_bookings)


def role_totals(spark: SparkSession, base: str) -> DataFrame:
    return summary.role_totals(tables(spark, base).user_roles)


def pending_amount(spark: SparkSession, base: str) -> DataFrame:
    return summary.pending_amount(tables(spark, base).payment)


def deleted_totals(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return summary.deleted_totals(t.deleted_accounts, t.user_roles)


def dashboard_summary(spark: SparkSession, base: str) -> DataFrame:
    return summary.dashboard_summary(tables(spark, base))


def period_sales(spark: SparkSession, base: str, periods=EXAMPLE_PERIODS) -> DataFrame:
    return summary.period_sales(tables(spark, base), periods)


def overall_totals(spark: SparkSession, base: str) -> DataFrame:
    return summary.overall_totals(tables(spark, base))


def sales_report(spark: SparkSession, base: str, now_utc=EXAMPLE_NOW_UTC, zone=None) -> DataFrame:
    return summary.sales_report(tables(spark, base), now_utc, zone or REPORT_ZONE)


def sales_report_backfill(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                          end=EXAMPLE_RANGE[1]) -> DataFrame:
    return summary.sales_report_backfill(tables(spark, base), start, end)


def completed_booking_sample(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return summary.completed_booking_sample(tables(spark, base).car_bookings, n)


# --- Cash position ----------------------------------------------------------------------

def latest_tracker(spark: SparkSession, base: str) -> DataFrame:
    return accounts.latest_tracker(tables(spark, base).payment_tracker)


def payout_balance(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return accounts.payout_balance(t.payment, t.payment_tracker)


def subscription_revenue(spark: SparkSession, base: str) -> DataFrame:
    return accounts.subscription_revenue(tables(spark, base).subscriptions)


def ledger_totals(spark: SparkSession, base: str) -> DataFrame:
    return accounts.ledger_totals(tables(spark, base).account_transactions)


def account_summary(spark: SparkSession, base: str) -> DataFrame:
    return accounts.account_summary(tables(spark, base))


def recent_transactions(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return accounts.recent_transactions(tables(spark, base).account_transactions, n)


# --- Subscriptions ---------------------------------------------------------------------

def billable_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.billable_subscriptions(tables(spark, base).subscriptions)


def subscription_list(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return subscriptions.subscription_list(t.subscriptions, t.users)


def subscription_status_class(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.subscription_status_class(billable_subscriptions(spark, base))


def subscription_kpis(spark: SparkSession, base: str) -> DataFrame:
    return subscriptions.subscription_kpis(billable_subscriptions(spark, base))


# --- Fleet and listings ----------------------------------------------------------------

def vendor_fleet(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return fleet.vendor_fleet(t.users, t.user_roles, t.vendor_cars)


def listing_history_counts(spark: SparkSession, base: str) -> DataFrame:
    return fleet.listing_history_counts(tables(spark, base).vendor_car_listings)


def best_listing(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    return fleet.best_listing(tables(spark, base).vendor_car_listings, as_of)


def latest_subscription(spark: SparkSession, base: str) -> DataFrame:
    return fleet.latest_subscription(tables(spark, base).subscriptions)


def car_listing_status(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    t = tables(spark, base)
    return fleet.car_listing_status(t.vendor_cars, t.vendor_car_listings, as_of)


def subscription_date_status(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    return fleet.subscription_date_status(tables(spark, base).subscriptions, as_of)


def vendor_listings(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    return fleet.vendor_listings(tables(spark, base), as_of)


def car_presence_segments(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    rows = fleet.vendor_listings(tables(spark, base), as_of, ordered=False)
    return fleet.car_presence_segments(rows)


def filter_vendor_listings(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF, segment="HasCar",
                           listing="Active", subscription=None, search=" qa ") -> DataFrame:
    rows = fleet.vendor_listings(tables(spark, base), as_of, ordered=False)
    return fleet.filter_vendor_listings(rows, segment, listing, subscription, search)


# --- Payout ledger and its reports -----------------------------------------------------


def gateway_attempts(spark: SparkSession, base: str) -> DataFrame:
    return gateway.gateway_attempts(tables(spark, base).gateway_responses)


def gateway_amounts(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return payouts.gateway_amounts(t.payment, t.gateway_responses)


def payout_base(spark: SparkSession, base: str) -> DataFrame:
    return payouts.payout_base(tables(spark, base)).select(*payouts.PAYOUT_BASE_COLUMNS)


def ledger(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The payout ledger, or only the columns that a report reads."""
    return payouts.payout_ledger(tables(spark, base), columns=list(columns) or None)


def payout_ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger(spark, base)


def payout_ledger_table(spark: SparkSession, base: str) -> DataFrame:
    """Build the payout ledger, publish it as a table for later jobs, and read it back."""
    return jobs.build_payout_ledger(spark, base, job_folder(spark, "payout_ledger", fresh=True))


def settlement_amounts(spark: SparkSession, base: str) -> DataFrame:
    return payouts.settlement_amounts(ledger(
        spark, base, "payment_id", "total_amount", "gateway_payment_amount", "payment_tracker_id", "profit"))


def advance_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return payouts.advance_reconciliation(ledger(
        spark, base, "payment_id", "total_amount", "amount", "gateway_payment_amount"))


def filter_payouts(spark: SparkSession, base: str, vendor="motors", start="2025-01-01", end="2025-06-30",
                   paid="Pending", booking_status=None, delivery="Home Delivery") -> DataFrame:
    """Ledger rows that pass the filters; a filter that is None or empty passes every row."""
    rows = ledger(spark, base, *payouts.FILTERED_COLUMNS)
    rows = payouts.filter_payouts(rows, vendor=vendor, start=start, end=end, paid=paid,
                                  booking_status=booking_status, delivery=delivery)
    return rows.select(*payouts.FILTERED_COLUMNS)


def payout_kpis(spark: SparkSession, base: str, vendor="motors", start="2025-01-01", end="2025-06-30",
                paid="Pending", booking_status=None, delivery="Home Delivery") -> DataFrame:
    """One row of KPIs over the rows of ``filter_payouts``."""
    return payouts.payout_kpis(filter_payouts(spark, base, vendor, start, end, paid, booking_status, delivery))


def payout_proposals(spark: SparkSession, base: str) -> DataFrame:
    return payouts.payout_proposals(ledger(
        spark, base, "payment_id", "user_id", "booking_status", "gateway_payment_amount", "payment_payto",
        "paid_amount", "payment_notes"))


def vendor_payout_summary(spark: SparkSession, base: str) -> DataFrame:
    return payouts.vendor_payout_summary(ledger(
        spark, base, "vendor_id", "amount", "gateway_payment_amount", "payment_tracker_id", "paid_amount", "profit"))


def gateway_mismatch_report(spark: SparkSession, base: str) -> DataFrame:
    return payouts.gateway_mismatch_report(ledger(
        spark, base, "payment_id", "vendor_id", "vendor_name", "amount", "gateway_payment_amount"))


def payment_statement(spark: SparkSession, base: str, **filters) -> DataFrame:
    rows = ledger(spark, base, *payouts.FILTERED_COLUMNS, "booking_id", "total_amount", "booking_end_date", "customer_name")
    return statements.payment_statement(payouts.filter_payouts(rows, **filters))


def vendor_trip_statement(spark: SparkSession, base: str, vendor=None, vendor_id: int = 1,
                          referral: str = "", start=None, end=None) -> DataFrame:
    """Trips of one vendor; by default the vendor whose id is ``vendor_id``.

    When no name is given, the vendor's display name is looked up in ``users`` (one
    row) and matched the same way a typed name would be.
    """
    t = tables(spark, base)
    if vendor is None:
        from pyspark.sql import functions as F

        row = t.users.filter(F.col("id") == vendor_id).select("name").limit(1).collect()
        name = row[0]["name"] if row and row[0]["name"] is not None else f"Vendor #{vendor_id}"
        vendor = name
    return statements.vendor_trip_statement(payouts.payout_ledger(t), vendor, referral, start, end)


def formatted_payout_ledger(spark: SparkSession, base: str) -> DataFrame:
    return statements.formatted_payout_ledger(ledger(
        spark, base, "payment_id", "amount", "total_amount", "gateway_payment_amount", "paid_amount", "profit",
        "booking_start_date", "booking_end_date", "vendor_name", "vendor_phone_number", "customer_name",
        "customer_phone_number"))


def booking_status_domain(spark: SparkSession, base: str) -> DataFrame:
    return statements.booking_status_domain(ledger(spark, base, "booking_status"))


# --- Jobs that write, run into a fresh folder under the shared work root ------------------


EXAMPLE_NOW = "2025-06-30 12:00:00"


def sales_report_output(spark: SparkSession, base: str, now_utc=EXAMPLE_NOW_UTC) -> DataFrame:
    return jobs.run_sales_report(spark, base, job_folder(spark, "sales_report", fresh=True), now_utc)


def sales_report_backfill_output(spark: SparkSession, base: str, start=EXAMPLE_RANGE[0],
                                 end=EXAMPLE_RANGE[1]) -> DataFrame:
    return jobs.sales_report_backfill(spark, base, job_folder(spark, "sales_report_days", fresh=True),
                                      start, end)


def day_wise_backfill(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    return jobs.day_wise_backfill(spark, base, job_folder(spark, "day_wise", fresh=True), start, end)


def publish_payout_ledger(spark: SparkSession, base: str, day="2025-06-30") -> DataFrame:
    out = jobs.publish_payout_ledger(spark, base, job_folder(spark, "payout_ledger_files", fresh=True), day)
    return out.select("payment_id", "booking_id", "vendor_id", "gateway_payment_amount", "amount",
                      "paid_amount", "profit")


def set_listing_end_dates(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF, now=EXAMPLE_NOW) -> DataFrame:
    out = jobs.apply_listing_end_dates(spark, base, job_folder(spark, "listing_end_dates", fresh=True),
                                       as_of, now)
    return out["vendor_car_listings"]


def reactivate_cars(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF, now=EXAMPLE_NOW) -> DataFrame:
    out = jobs.apply_listing_end_dates(spark, base, job_folder(spark, "listing_end_dates", fresh=True),
                                       as_of, now)
    return out["vendor_cars"]


def set_subscription_end_dates(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF,
                               now=EXAMPLE_NOW) -> DataFrame:
    out = jobs.apply_subscription_end_dates(
        spark, base, job_folder(spark, "subscription_end_dates", fresh=True), as_of, now)
    return out["subscriptions"]


def append_transactions(spark: SparkSession, base: str, now=EXAMPLE_NOW) -> DataFrame:
    out = jobs.apply_new_transactions(spark, base, job_folder(spark, "new_transactions", fresh=True), now)
    return out["account_transactions"]


def soft_delete_transactions(spark: SparkSession, base: str, now=EXAMPLE_NOW) -> DataFrame:
    out = jobs.apply_transaction_deletes(spark, base, job_folder(spark, "transaction_deletes", fresh=True),
                                         now)
    return out["account_transactions"]


def resolve_payees(spark: SparkSession, base: str) -> DataFrame:
    return jobs.resolve_payout_requests(spark, base, job_folder(spark, "payout_requests", fresh=True))["commands"]


def upsert_payouts(spark: SparkSession, base: str) -> DataFrame:
    return jobs.apply_payouts(spark, base, job_folder(spark, "payouts", fresh=True))["payment_tracker"]


def validate_commands(spark: SparkSession, base: str) -> DataFrame:
    return changes.validate_commands(tables(spark, base))


def end_of_day_close(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF, now=EXAMPLE_NOW) -> DataFrame:
    return jobs.end_of_day_close(spark, base, job_folder(spark, "day_close", fresh=True), as_of, now)


# --- Audits, cohorts and the cash book -----------------------------------------------------

def gateway_order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return audits.gateway_order_reconciliation(t.payment, t.gateway_responses)


def dangling_reference_audit(spark: SparkSession, base: str) -> DataFrame:
    return jobs.audit_references(spark, base, job_folder(spark, "reference_audit", fresh=True))


def sales_report_restatement(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    return daily.sales_report_restatement(tables(spark, base), start, end)


def monthly_fleet_availability(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    t = tables(spark, base)
    return fleet.monthly_fleet_availability(t.vendor_cars, t.vendor_car_listings, t.pause_listings, start, end)


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return customers.customer_retention(t.payment, t.car_bookings)


def cash_book(spark: SparkSession, base: str) -> DataFrame:
    work_root(spark)  # registers the checkpoint folder
    return accounts.cash_book(tables(spark, base).account_transactions)


def payout_ledger_refresh(spark: SparkSession, base: str, since="2026-06-01") -> DataFrame:
    """The ledger as it stood before a day, brought up to date with later payments and the queued payouts."""
    root = job_folder(spark, "ledger_refresh", fresh=True)
    jobs.build_payout_ledger(spark, base, root, before=since)
    trackers = jobs.apply_payouts(spark, base, root)["payment_tracker"]
    return jobs.refresh_payout_ledger(tables(spark, base).replace(payment_tracker=trackers), root)


def snapshot_difference(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF, now=EXAMPLE_NOW) -> DataFrame:
    """Audit trail of the queued change requests: the rows that they add or change, and in which columns."""
    older = tables(spark, base)
    newer = jobs.apply_all_requests(older, job_folder(spark, "snapshots", fresh=True), as_of, now)
    return audits.snapshot_difference(older, newer, change_stream.STATE_TABLES)


def listing_status_spans(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    t = tables(spark, base)
    return fleet.listing_status_spans(t.vendor_cars, t.vendor_car_listings, t.pause_listings, start, end)


def unsubscribed_listing_periods(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    t = tables(spark, base)
    return fleet.unsubscribed_listing_periods(t.vendor_cars, t.vendor_car_listings, t.subscriptions, start, end)


def settlement_run(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    return jobs.settlement_run(tables(spark, base), job_folder(spark, "settlement", fresh=True), as_of)


def erase_deleted_people(spark: SparkSession, base: str, before=EXAMPLE_AS_OF) -> DataFrame:
    """The next users table; notes on payouts and plates of cars are erased with it."""
    return jobs.erase_deleted_people(tables(spark, base), job_folder(spark, "erasure", fresh=True), before).users


def overlapping_trips(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return customers.overlapping_trips(t.payment, t.car_bookings)


def duplicate_people(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return customers.duplicate_people(t.users, t.deleted_accounts)


def unusual_days(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    t = tables(spark, base)
    return daily.unusual_days(t.payment, t.car_bookings, start, end)


# --- Approximate figures and streams ------------------------------------------------------

def approx_daily_paying_customers(spark: SparkSession, base: str, start="2024-01-01",
                                  end="2026-06-30") -> DataFrame:
    t = tables(spark, base)
    return approx.approx_daily_paying_customers(t.payment, t.car_bookings, start, end)


def active_customers_any_range(spark: SparkSession, base: str, start="2024-01-01", end="2026-06-30") -> DataFrame:
    """Estimated paying customers of every range of whole months, from summaries stored once per day."""
    root = job_folder(spark, "customer_summaries", fresh=True)
    jobs.store_customer_summaries(tables(spark, base), root, start, end)
    first = daily.calendar(spark, start, end, "from_day").filter(F.dayofmonth("from_day") == 1)
    last = F.explode(F.sequence(F.col("from_day"), F.trunc(F.lit(end).cast("date"), "month"), F.expr("INTERVAL 1 MONTH")))
    ranges = first.select("from_day", last.alias("last_month")).select("from_day", F.last_day("last_month").alias("to_day"))
    return approx.active_customers(jobs.read_customer_summaries(spark, root), ranges)


def approx_vendor_payment_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_vendor_payment_quantiles(tables(spark, base).payment)


def approx_dashboard_summary(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_dashboard_summary(tables(spark, base))


def payment_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the payment extract into a deduplicated table and read the table back."""
    root = job_folder(spark, "payment_ingest", fresh=True)
    q = payment_stream.ingest_payments(spark, base, f"{root}/table", f"{root}/_checkpoint")
    q.awaitTermination()
    return payment_stream.read_ingested(spark, f"{root}/table")


def streaming_day_wise_analytics(spark: SparkSession, base: str, start="2024-01-01",
                                 end="2026-06-30") -> DataFrame:
    """Stream the payment extract through the day-wise updater and read the report."""
    root = job_folder(spark, "streaming_day_wise", fresh=True)
    q = payment_stream.streaming_day_wise_analytics(spark, base, base, root, start, end)
    q.awaitTermination()
    return payment_stream.read_day_wise(spark, base, root, start, end)


def active_pauses(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    t = tables(spark, base)
    return fleet.active_pauses(t.vendor_cars, t.pause_listings, as_of)


def pause_details(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF) -> DataFrame:
    t = tables(spark, base)
    rows = fleet.with_car_names(fleet.vendor_fleet(t.users, t.user_roles, t.vendor_cars), t.car_brands, t.car_models)
    return fleet.pause_details(rows, t.pause_listings, as_of)


def load_tables(spark: SparkSession, base: str) -> DataFrame:
    """Land every extract into a fresh folder and report rows read, loaded and quarantined."""
    return landing.load_tables(spark, base, job_folder(spark, "landing", fresh=True))


def missing_table_fallback(spark: SparkSession, base: str, absent="users", as_of=EXAMPLE_AS_OF, start=EXAMPLE_RANGE[0],
                           end=EXAMPLE_RANGE[1]) -> DataFrame:
    """What every report that reads the table ``absent`` gives without it."""
    return fallback.degraded_reports(tables(spark, base), absent, as_of=as_of, start=start, end=end, now_utc=EXAMPLE_NOW_UTC)


def change_request_stream_apply(spark: SparkSession, base: str, as_of=EXAMPLE_AS_OF,
                                now=EXAMPLE_NOW) -> DataFrame:
    """Stream the queued requests through the change applier; return every decision."""
    root = job_folder(spark, "change_stream", fresh=True)
    q = change_stream.start_change_stream(spark, base, base, root, as_of, now)
    q.awaitTermination()
    return change_stream.read_decisions(spark, root)


def payment_statement_export(spark: SparkSession, base: str, day="2025-06-30", **filters) -> DataFrame:
    """The settlement statement, also exported as a dated CSV file under the work folder."""
    statement = payment_statement(spark, base, **filters)
    return jobs.exported_statement(spark, statement, job_folder(spark, "statements", fresh=True),
                                   "payment_statement", day)


def vendor_trip_statement_export(spark: SparkSession, base: str, day="2025-06-30", **kwargs) -> DataFrame:
    """The vendor's trip statement, also exported as a dated CSV file under the work folder."""
    statement = vendor_trip_statement(spark, base, **kwargs)
    return jobs.exported_statement(spark, statement, job_folder(spark, "statements", fresh=True),
                                   "vendor_trip_statement", day)
