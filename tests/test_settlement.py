"""Settling open payments, erasing deleted people, and customer counts from stored summaries."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from rentalytics.operators import approx, fleet, payouts
from rentalytics.plans import jobs, reports
from rentalytics.sources import sinks
from rentalytics.sources.tables import Tables

from helpers import duck_rows, same_bag, spark_rows

AS_OF = "2025-06-30"


def scratch():
    return tempfile.mkdtemp(prefix="rentalytics-settlement-")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_settled_payments_are_paid_once(spark, folder, request):
    t, root = Tables(spark, request.getfixturevalue(folder)), scratch()
    figures = jobs.settlement_run(t, root, AS_OF).collect()
    version = sinks.committed_version(spark, root, "settlement")
    transfers = sinks.read_form(spark, f"{root}/settlement/{version}/transfers", "csv", "vendor_id long, vendor_name string, payment_id long, booking_id long, amount decimal(18,2)")
    records = sinks.read_published(spark, root, "payment_tracker", key="settlement")
    held = sinks.read_published(spark, root, "held_payments", key="settlement")
    added = records.join(t.payment_tracker.select("id"), "id", "left_anti")
    paid = spark_rows(transfers.select("payment_id", "booking_id", "vendor_id", "amount"))
    assert paid and same_bag(paid, spark_rows(added.select("payment_id", "car_booking_id", "payto", "amount_paid")))
    assert {r.profit for r in added.collect()} == {Decimal("234.82")}
    assert records.select("id").distinct().count() == records.count() == t.payment_tracker.count() + len(paid)
    assert sum(r.paid_payments for r in figures) == len(paid) and sum(r.held_payments for r in figures) == held.count()
    assert sum(r.paid_amount for r in figures) == sum(r.amount for r in transfers.collect())
    again = jobs.settlement_run(t.replace(payment_tracker=records), scratch(), AS_OF).collect()
    assert sum(r.paid_payments for r in again) == 0 and sum(r.held_payments for r in again) == held.count()


def test_reasons_to_hold_a_payment(spark):
    """The payments are made up for the test."""
    ended = dt.datetime(2025, 6, 29, 23)
    rows = [(1, 7, "Ongoing", ended, 300), (2, None, "Ongoing", ended, 300), (3, 7, "CANCELLED by user", ended, 300), (4, 7, "Ongoing", dt.datetime(2025, 6, 30), 300),
            (5, 7, "Ongoing", None, 300), (6, 7, "Ongoing", ended, None), (7, 7, "Ongoing", ended, Decimal("234.82")), (8, 7, "Ongoing", ended, 10**17)]
    ledger = spark.createDataFrame([(i, i, v, "name", None if g is None else Decimal(g), s, e, None) for i, v, s, e, g in rows],
                                   "payment_id long, booking_id long, vendor_id long, vendor_name string, gateway_payment_amount decimal(38,2), booking_status string, booking_end_date timestamp_ntz, payment_tracker_id long")
    held = {r.payment_id: r.held for r in payouts.open_payments(ledger, AS_OF).collect()}
    assert held == {1: None, 2: "no_vendor", 3: "cancelled", 4: "not_finished", 5: "not_finished", 6: "nothing_payable", 7: "nothing_payable", 8: "too_large"}


def test_erased_people_leave_figures_as_they_were(spark, sf001):
    t = Tables(spark, sf001)
    # Made up for the test: some vendors were deleted too.
    vendors = t.vendor_cars.filter("vendor_id % 5 = 2").selectExpr("vendor_id AS user_id", "TIMESTAMP_NTZ '2025-06-29 23:59:59' AS deleted_on")
    t = t.replace(deleted_accounts=t.deleted_accounts.unionByName(vendors))
    after = jobs.erase_deleted_people(t, scratch(), AS_OF)
    gone = {r.user_id for r in t.deleted_accounts.collect() if r.deleted_on and r.deleted_on < dt.datetime(2025, 6, 30)}
    for name, person, personal in (("payment_tracker", "payto", "notes"), ("vendor_cars", "vendor_id", "vehicle_number")):
        before = {r.id: r.asDict() for r in t.get(name).collect()}
        want = {i: {**r, personal: None} if r[person] in gone else r for i, r in before.items()}
        assert {r.id: r.asDict() for r in after.get(name).collect()} == want != before
    again = jobs.erase_deleted_people(after, scratch(), AS_OF)
    for name in ("users", "payment_tracker", "vendor_cars"):
        assert same_bag(spark_rows(again.get(name)), spark_rows(after.get(name)))
    kpis = [spark_rows(payouts.vendor_payout_summary(payouts.payout_ledger(x))) for x in (t, after)]
    assert same_bag(*kpis)


EXACT = """
WITH active AS (
  SELECT DISTINCT b.created_on::DATE AS day, b.user_id FROM car_bookings b JOIN payment p ON p.booking_id = b.id
  WHERE p.row_status = 0 AND upper(rtrim(p.status)) = 'SUCCESS' AND b.user_id IS NOT NULL)
SELECT f.from_day, f.to_day, count(DISTINCT user_id) FROM ranges f LEFT JOIN active ON day BETWEEN from_day AND to_day GROUP BY ALL
"""
MONTHS = "SELECT a::DATE AS from_day, last_day(b::DATE) AS to_day FROM generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) x(a), generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) y(b) WHERE a <= b"


def close(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[r] - n) <= max(1, 0.02 * n) for r, n in want.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customers_of_all_ranges_of_months(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = {tuple(r[:2]): r[2] for r in spark_rows(reports.active_customers_any_range(spark, base))}
    assert len(got) == 465
    close(got, {tuple(r[:2]): r[2] for r in duck_rows(base, f"WITH ranges AS ({MONTHS}) {EXACT.strip().replace('WITH active', ', active', 1)}")})


def test_customers_of_ranges_that_cut_months_and_replaced_days(spark, sf0001):
    t, root = Tables(spark, sf0001), scratch()
    jobs.store_customer_summaries(t, root, "2025-01-01", "2025-04-30")
    ranges = [("2025-01-10", "2025-01-20"), ("2025-01-10", "2025-02-03"), ("2025-01-01", "2025-02-27"), ("2025-01-31", "2025-04-01"), ("2025-02-28", "2025-02-28"), ("2025-02-01", "2025-03-31")]
    values = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in ranges)
    asked = spark.sql(f"SELECT * FROM VALUES {values} AS r(from_day, to_day)")

    def estimates():
        return {tuple(r[:2]): r[2] for r in spark_rows(approx.active_customers(jobs.read_customer_summaries(spark, root), asked))}

    want = {tuple(r[:2]): r[2] for r in duck_rows(sf0001, f"WITH ranges(from_day, to_day) AS (VALUES {values}) {EXACT.strip().replace('WITH active', ', active', 1)}")}
    close(estimates(), want)
    files = {p: os.path.getmtime(os.path.join(p, f)) for p, _, names in os.walk(root) for f in names}
    jobs.store_customer_summaries(t.replace(payment=t.payment.limit(0)), root, "2025-02-01", "2025-02-28")
    left = estimates()
    assert left["2025-02-28", "2025-02-28"] == 0 and left["2025-01-10", "2025-01-20"] == want["2025-01-10", "2025-01-20"]
    now = {p: os.path.getmtime(os.path.join(p, f)) for p, _, names in os.walk(root) for f in names}
    assert files.items() < now.items()


def test_unsubscribed_periods_of_overlapping_listings(spark):
    """The cars and periods are made up for the test."""
    d = lambda day: dt.datetime(2025, 1, day, 9)
    cars = spark.createDataFrame([(1, 5, 0), (2, 5, None), (3, None, 0), (4, 5, 1)], "id long, vendor_id long, row_status int")
    listings = spark.createDataFrame([(1, d(2), d(6), 0, 0), (1, d(4), d(9), 0, 0), (2, None, d(3), None, None), (2, d(20), None, 0, 0), (3, d(1), d(9), 0, 0), (4, d(1), d(9), 0, 0)],
                                     "vendor_car_id long, start_listing_date timestamp_ntz, end_listing_date timestamp_ntz, is_cancelled int, row_status int")
    paid = spark.createDataFrame([(5, d(4), d(5), "x", 0), (5, d(5), d(5), None, None), (5, d(1), d(9), "inactive ", 0), (5, d(1), None, "x", 0)],
                                 "vendor_id long, start_date timestamp_ntz, end_date timestamp_ntz, status string, row_status int")
    got = spark_rows(fleet.unsubscribed_listing_periods(cars, listings, paid, "2025-01-01", "2025-01-31"))
    assert sorted(got) == [(5, "2025-01-01", "2025-01-03", 4), (5, "2025-01-06", "2025-01-08", 3)]
