"""Plan properties: pushdown, no Python outside reply parsing, partition-count independence."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import approx, daily, payments, payouts, summary
from rentalytics.plans import reports
from rentalytics.sources.tables import Tables

from helpers import same_bag, spark_rows

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_is_jvm_only_and_pushes_ranges(spark, sf001):
    plan = plan_text(daily.day_wise_analytics(Tables(spark, sf001), "2025-01-01", "2025-03-31"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "GreaterThanOrEqual(created_on,2025-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(deleted_on,2025-01-01T00:00)" in plan


def test_only_the_reply_parse_is_python(spark, sf001):
    plan = plan_text(payouts.payout_ledger(Tables(spark, sf001)))
    assert plan.count("MapInArrow") >= 1
    assert not any(n in plan for n in PYTHON_NODES if n != "MapInArrow")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(summary.pending_amount(Tables(spark, sf001).payment))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "gateway_order_id" not in scan and "created_on" not in scan


def test_results_do_not_depend_on_partition_count(spark, sf001):
    t = Tables(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(payouts.vendor_payout_summary(payouts.payout_ledger(t)))
        b = spark_rows(summary.dashboard_summary(t))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert same_bag(a, spark_rows(payouts.vendor_payout_summary(payouts.payout_ledger(t))))
        assert same_bag(b, spark_rows(summary.dashboard_summary(t)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sketched_counts_within_bounds(spark, sf001):
    t = Tables(spark, sf001)
    got = approx.approx_daily_paying_customers(t.payment, t.car_bookings, "2024-01-01", "2026-06-30")
    exact = payments.booking_payments(t.payment, t.car_bookings).groupBy(
        F.to_date("created_on").alias("day")).agg(F.count_distinct("user_id").alias("x"), F.count("*").alias("n"))
    rows = got.join(exact, "day").collect()
    assert rows and all(r["paid_bookings"] == r["n"] for r in rows)
    assert all(r["paying_customers"] == r["x"] if r["x"] < 100 else abs(r["paying_customers"] - r["x"]) <= 0.05 * r["x"]
               for r in rows)
    a = approx.approx_dashboard_summary(t).collect()[0]
    e = summary.dashboard_summary(t).collect()[0]
    for c in ("total_bookings", "total_customers", "total_vendors", "total_deleted_customers", "total_deleted_vendors"):
        assert abs(a[c] - e[c]) <= 0.02 * e[c]
    assert (a["gross_earnings"], a["pending_amount"]) == (e["gross_earnings"], e["pending_amount"])


def test_quantiles_are_actual_amounts_near_their_rank(spark, sf001):
    t = Tables(spark, sf001)
    q = {r["vendor_id"]: r for r in approx.approx_vendor_payment_quantiles(t.payment).collect()}
    pay = payments.successful_payments(t.payment).filter(F.col("vendor_id").isNotNull() & F.col("amount").isNotNull())
    amounts = {}
    for r in pay.select("vendor_id", "amount").collect():
        amounts.setdefault(r["vendor_id"], []).append(r["amount"])
    for vendor, values in amounts.items():
        values.sort()
        n = len(values)
        assert q[vendor]["payments"] == n
        for col, frac in (("p50_amount", 0.5), ("p90_amount", 0.9)):
            v = q[vendor][col]
            ranks = [i for i, x in enumerate(values) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and min(abs(r - frac * n) for r in ranks) <= tol + 1


READ_ONLY_REPORTS = [
    "successful_payments", "payments_in_date_range", "dedupe_payments", "paid_bookings", "primary_role",
    "daily_registrations", "daily_booking_revenue", "daily_deletions", "fill_days", "day_wise_analytics",
    "day_wise_totals", "day_wise_preset", "daily_bookings_series", "daily_earnings_series", "booking_totals",
    "role_totals", "pending_amount", "deleted_totals", "dashboard_summary", "period_sales", "overall_totals",
    "sales_report", "sales_report_backfill", "completed_booking_sample", "latest_tracker", "payout_balance",
    "subscription_revenue", "ledger_totals", "account_summary", "recent_transactions", "billable_subscriptions",
    "subscription_list", "subscription_status_class", "subscription_kpis", "vendor_fleet",
    "listing_history_counts", "best_listing", "latest_subscription", "car_listing_status",
    "subscription_date_status", "vendor_listings", "car_presence_segments", "filter_vendor_listings",
    "gateway_attempts", "gateway_amounts", "payout_base", "payout_ledger", "settlement_amounts",
    "advance_reconciliation", "filter_payouts", "payout_kpis", "payout_proposals", "vendor_payout_summary",
    "gateway_mismatch_report", "payment_statement", "formatted_payout_ledger", "booking_status_domain",
    "listing_status_spans", "overlapping_trips", "duplicate_people", "unusual_days",
    "validate_commands", "approx_daily_paying_customers", "approx_vendor_payment_quantiles",
    "approx_dashboard_summary", "active_pauses", "pause_details", "missing_table_fallback",
]


def test_no_report_plans_a_cartesian_product(spark, sf0001):
    for name in READ_ONLY_REPORTS:
        plan = plan_text(getattr(reports, name)(spark, sf0001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize(("column", "lookups"), [
    ("booking_status", {"car_bookings"}),
    ("gateway_payment_amount", {"gateway_responses"}),
    ("vendor_name", {"users"}),
    ("profit", {"payment_tracker", "gateway_responses"}),
    ("customer_name", {"car_bookings", "users"}),
])
def test_ledger_columns_take_only_their_lookups(spark, sf001, column, lookups):
    t = Tables(spark, sf001)
    part = payouts.payout_ledger(t, columns=["payment_id", column])
    assert {Path(file).stem for file in part.inputFiles()} == {"payment", *lookups}
    whole = payouts.payout_ledger(t).select("payment_id", column)
    assert same_bag(spark_rows(part), spark_rows(whole))


def test_attempt_is_chosen_once_for_a_payment(spark, sf0001):
    amounts = payouts.payout_ledger(Tables(spark, sf0001), columns=["payment_id", "gateway_payment_amount"])
    assert plan_text(amounts).count("array_min(") == 1


def test_formatted_ledger_reads_payout_records_up_to_the_amount(spark, sf0001):
    plan = plan_text(reports.formatted_payout_ledger(spark, sf0001))
    (scan,) = [line for line in plan.splitlines() if "FileScan parquet" in line and "payment_tracker.parquet" in line]
    assert "amount_paid" in scan and "profit" not in scan and "notes" not in scan


def test_payout_reports_accept_no_filter(spark, sf001):
    none = dict.fromkeys(("vendor", "start", "end", "paid", "delivery"))
    assert reports.payout_kpis(spark, sf001, **none).first()["row_count"] == reports.payout_ledger(spark, sf001).count()
