"""Worked cases on small rows built here, including odd ones (NULLs, repeats, ties).

Every row, name, phone number and gateway reply in this file is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from rentalytics.operators import accounts, daily, fleet, payouts, statements, subscriptions, summary
from rentalytics.schemas import SCHEMAS
from rentalytics.sources.gateway import parse_reply
from rentalytics.sources.tables import Tables

D = Decimal
TS = dt.datetime


def frame(spark, name, *rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def empty_catalog(spark, **given):
    frames = {n: frame(spark, n) for n in SCHEMAS}
    frames.update(given)
    return Tables(spark, frames=frames)


def test_split_payment_dates_revenue_by_booking_creation(spark):
    bookings = frame(spark, "car_bookings", dict(id=1, price=D("1000.00"), created_on=TS(2025, 7, 14, 10)))
    pay = frame(spark, "payment",
                dict(id=1, booking_id=1, amount=D("300.00"), status="SUCCESS", row_status=0, created_on=TS(2025, 7, 15, 9)),
                dict(id=1, booking_id=1, amount=D("300.00"), status="SUCCESS", row_status=0, created_on=TS(2025, 7, 15, 9)),
                dict(id=2, booking_id=1, amount=D("200.00"), status="success ", row_status=0, created_on=TS(2025, 7, 15, 9)),
                dict(id=3, booking_id=1, amount=D("50.00"), status="CREATED", row_status=0, created_on=TS(2025, 7, 15, 9)),
                dict(id=4, booking_id=1, amount=D("70.00"), status=" SUCCESS", row_status=0),
                dict(id=5, booking_id=1, amount=D("80.00"), status="SUCCESS", row_status=None))
    t = empty_catalog(spark, car_bookings=bookings, payment=pay)
    rows = {r["date"]: r for r in daily.day_wise_analytics(t, "2025-07-14", "2025-07-15").collect()}
    assert rows[dt.date(2025, 7, 14)]["total_bookings"] == 1
    assert rows[dt.date(2025, 7, 14)]["total_revenue"] == D("500.00")
    assert rows[dt.date(2025, 7, 14)]["total_profit"] == D("1000.00")
    assert rows[dt.date(2025, 7, 15)]["total_bookings"] == 0
    assert summary.pending_amount(pay).collect()[0]["pending_amount"] == D("50.00")


def test_series_length_and_constant_columns(spark):
    bookings = frame(spark, "car_bookings", *[dict(id=i, created_on=TS(2025, 7, d, 8)) for i, d in ((1, 13), (2, 14), (3, 16))])
    pay = frame(spark, "payment", *[dict(id=i, booking_id=i, amount=D("10.00"), status="SUCCESS", row_status=0) for i in (1, 2, 3)])
    t = empty_catalog(spark, car_bookings=bookings, payment=pay)
    rows = daily.daily_bookings_series(t, "2025-07-15", 2).orderBy("day").collect()
    assert [(r["day"], r["count"], r["total_amount"]) for r in rows] == [
        (dt.date(2025, 7, 14), 1, D("0.00")), (dt.date(2025, 7, 15), 0, D("0.00"))]


def test_people_are_counted_three_ways(spark):
    users = frame(spark, "users", dict(id=1, created_on=TS(2025, 7, 15, 8)))
    roles = frame(spark, "user_roles", dict(user_id=1, role_id=1, row_status=1), dict(user_id=1, role_id=2, row_status=0),
                  dict(user_id=9, role_id=2, row_status=0))
    t = empty_catalog(spark, users=users, user_roles=roles)
    reg = daily.daily_registrations(users, roles, "2025-07-15", "2025-07-15").collect()[0]
    assert (reg["total_users"], reg["total_vendors"]) == (1, 0)
    tot = summary.role_totals(roles).collect()[0]
    assert (tot["total_customers"], tot["total_vendors"]) == (1, 2)
    overall = summary.overall_totals(t).collect()[0]
    assert (overall["overall_customers"], overall["overall_vendors"]) == (1, 1)


def test_ends_today_rules(spark):
    end = TS(2025, 7, 15, 9)
    listings = frame(spark, "vendor_car_listings", dict(id=1, vendor_car_id=1, end_listing_date=end, row_status=0, is_cancelled=0))
    subs = frame(spark, "subscriptions", dict(id=1, vendor_id=1, status="ACTIVE", end_date=end, row_status=0))
    cars = frame(spark, "vendor_cars", dict(id=1, vendor_id=1, row_status=0))
    assert fleet.car_listing_status(cars, listings, "2025-07-15").collect()[0]["listing_status"] == "Inactive"
    assert fleet.subscription_date_status(subs, "2025-07-15").collect()[0]["subscription_date_status"] == "Active"


def test_hidden_subscription_and_null_flag(spark):
    subs = frame(spark, "subscriptions",
                 dict(id=1, vendor_id=1, status="ACTIVE", end_date=TS(2025, 8, 1), row_status=None),
                 dict(id=2, vendor_id=2, status="ACTIVE", end_date=TS(2025, 8, 1), row_status=0),
                 dict(id=3, vendor_id=2, status="ACTIVE", end_date=TS(2025, 9, 1), row_status=1),
                 dict(id=4, vendor_id=3, status="pending", end_date=None, row_status=0),
                 dict(id=5, vendor_id=3, status="pending", end_date=None, row_status=0))
    assert subscriptions.billable_subscriptions(subs).filter("id = 1").count() == 0
    status = {r["vendor_id"]: (r["subscription_id"], r["subscription_date_status"])
              for r in fleet.subscription_date_status(subs, "2025-07-15").collect()}
    assert status == {1: (1, "Active"), 2: (3, "Inactive"), 3: (5, "Inactive")}


def test_listing_rank(spark):
    listings = frame(spark, "vendor_car_listings",
                     dict(id=1, vendor_car_id=1, end_listing_date=TS(2025, 7, 20), row_status=0, is_cancelled=0),
                     dict(id=2, vendor_car_id=1, end_listing_date=TS(2025, 8, 20), row_status=0, is_cancelled=1),
                     dict(id=3, vendor_car_id=2, created_on=TS(2025, 1, 1)),
                     dict(id=4, vendor_car_id=2, start_listing_date=TS(2024, 1, 1)))
    best = {r["vendor_car_id"]: r["id"] for r in fleet.best_listing(listings, "2025-07-15").collect()}
    assert best == {1: 1, 2: 4}
    counts = {r["vendor_car_id"]: r["listing_history_count"] for r in fleet.listing_history_counts(listings).collect()}
    assert counts == {1: 2, 2: 2}


def test_inactive_counts_as_active_word(spark):
    users = frame(spark, "users")
    subs = frame(spark, "subscriptions", *[dict(id=i, vendor_id=1, status=s, row_status=0)
                                           for i, s in enumerate(["ACTIVE", "INACTIVE", "Pending", None, "  "], 1)])
    rows = subscriptions.subscription_list(subs, users)
    k = subscriptions.subscription_kpis(rows).collect()[0]
    assert (k["total_subscriptions"], k["active_subscriptions"]) == (4, 2)
    classes = {r["id"]: (r["status_label"], r["status_class"]) for r in subscriptions.subscription_status_class(rows).collect()}
    assert classes[2] == ("INACTIVE", "success") and classes[4] == ("Unknown", "neutral") and classes[5] == ("Unknown", "neutral")


def test_repeated_vendor_grant_repeats_rows(spark):
    users = frame(spark, "users", dict(id=1, name=None, row_status=None), dict(id=2, name="B", row_status=0))
    roles = frame(spark, "user_roles", dict(user_id=1, role_id=2, row_status=0), dict(user_id=1, role_id=2, row_status=None),
                  dict(user_id=2, role_id=2, row_status=0))
    cars = frame(spark, "vendor_cars", *[dict(id=i, vendor_id=1, row_status=1 if i == 3 else 0) for i in (1, 2, 3)])
    rows = fleet.vendor_fleet(users, roles, cars).collect()
    assert sum(1 for r in rows if r["vendor_id"] == 1) == 6
    assert {r["vendor_name"] for r in rows if r["vendor_id"] == 1} == {"Vendor #1"}
    assert [r["car_id"] for r in rows if r["vendor_id"] == 2] == [None]


def test_gateway_tiers_and_amount_forms():
    body = '[{"cf_payment_id":1,"payment_status":"FAILED","payment_amount":100.50},' \
           '{"cf_payment_id":"2","payment_status":"SUCCESS","payment_amount":"200"}]'
    a = parse_reply(body)
    assert [x["cf_payment_id"] for x in a] == ["1", "2"]
    assert a[0]["amount_text"] == "100.50" and a[0]["amount_kind"] == "text"
    assert parse_reply("[]") is None and parse_reply('{"payment_amount":5}') is None
    assert parse_reply("oops") is None and parse_reply("[1,2]") is None and parse_reply('[{"a":NaN}]') is None
    kinds = [x["amount_kind"] for x in parse_reply('[{"payment_amount":null},{},{"payment_amount":true},{"payment_amount":[1]}]')]
    assert kinds == ["null", "absent", "other", "other"]


@pytest.mark.parametrize("gid,statuses,expected", [
    ("1", ("FAILED", "SUCCESS"), D("100.00")),
    ("9", ("FAILED", "SUCCESS"), D("200.00")),
    (None, ("FAILED", "SUCCESS"), D("200.00")),
    ("", ("FAILED", "PENDING"), D("100.00")),
])
def test_gateway_choice(spark, gid, statuses, expected):
    body = (f'[{{"cf_payment_id":1,"payment_status":"{statuses[0]}","payment_amount":100}},'
            f'{{"cf_payment_id":"2","payment_status":"{statuses[1]}","payment_amount":"200"}}]')
    pay = frame(spark, "payment", dict(id=7, gateway_order_id="o1", gateway_payment_id=gid, status="SUCCESS", row_status=0))
    replies = frame(spark, "gateway_responses", dict(order_id="o1", http_status=200, body=body))
    assert payouts.gateway_amounts(pay, replies).collect()[0]["gateway_payment_amount"] == expected


@pytest.mark.parametrize("amount,expected", [('"12.5"', D("12.50")), ("null", D("0.00")), ('""', D("0.00")),
                                             ('" 7 "', D("7.00")), ('"abc"', None), ("true", None), ("1.005", D("1.01"))])
def test_gateway_amount_coercion(spark, amount, expected):
    body = f'[{{"cf_payment_id":1,"payment_status":"SUCCESS","payment_amount":{amount}}}]'
    pay = frame(spark, "payment", dict(id=7, gateway_order_id="o1", gateway_payment_id="1", status="SUCCESS", row_status=0))
    replies = frame(spark, "gateway_responses", dict(order_id="o1", http_status=200, body=body))
    assert payouts.gateway_amounts(pay, replies).collect()[0]["gateway_payment_amount"] == expected


def test_absent_amount_is_null(spark):
    pay = frame(spark, "payment", dict(id=7, gateway_order_id="o1", gateway_payment_id="1"), dict(id=8, gateway_order_id=None),
                dict(id=9, gateway_order_id="o2"))
    replies = frame(spark, "gateway_responses", dict(order_id="o1", http_status=200, body='[{"cf_payment_id":1}]'),
                    dict(order_id="o2", http_status=404, body='[{"payment_amount":5}]'))
    got = {r["payment_id"]: r["gateway_payment_amount"] for r in payouts.gateway_amounts(pay, replies).collect()}
    assert got == {7: None, 8: None, 9: None}


def test_gateway_amounts_of_odd_payments_and_replies(spark):
    """Repeated payments, no order or payment id, and attempts without an id, a status or an amount."""
    body = '[{"payment_amount":5},{"cf_payment_id":"1","payment_status":"SUCCESS"},{"cf_payment_id":"2","payment_amount":" "},' \
           '{"cf_payment_id":"2","payment_gateway_details":{"gateway_payment_id":"3"},"payment_amount":"8"}]'
    unnamed = '[{"payment_amount":5},{"payment_status":"success","payment_amount":6}]'
    pay = frame(spark, "payment", *[dict(id=i, gateway_order_id=order, gateway_payment_id=gid, status="SUCCESS", row_status=0)
                                    for i, order, gid in ((1, "o1", "1"), (2, "o1", "2"), (2, "o1", "2"), (3, "o1", "3"), (4, "o1", None),
                                                          (5, "o2", None), (6, "o2", ""), (7, None, "1"), (8, "none", "1"))])
    replies = frame(spark, "gateway_responses", dict(order_id="o1", http_status=200, body=body),
                    dict(order_id="o2", http_status=200, body=unnamed), dict(order_id="o3", http_status=200, body=None))
    want = [(1, None), (2, D("0.00")), (3, D("8.00")), (4, None), (5, D("5.00")), (6, D("5.00")), (7, None), (8, None)]
    assert sorted(tuple(r) for r in payouts.gateway_amounts(pay, replies).collect()) == want
    t = empty_catalog(spark, payment=pay, gateway_responses=replies)
    ledger = payouts.payout_ledger(t).select("payment_id", "gateway_payment_amount")
    assert sorted(tuple(r) for r in ledger.collect()) == want


def test_some_columns_of_odd_payout_records(spark):
    """Each column of the current record is the same whether asked for alone or with all, also where ids are repeated."""
    trackers = frame(spark, "payment_tracker", dict(id=1, payment_id=5, amount_paid=D("9.00"), notes="z"),
                     dict(id=2, payment_id=5, car_booking_id=7, amount_paid=D("1.00"), notes="a"),
                     dict(id=2, payment_id=5, car_booking_id=None, payto=8, amount_paid=D("3.00"), notes="b"),
                     dict(id=3, payment_id=6), dict(id=3, payment_id=6), dict(id=4, payment_id=None, amount_paid=D("2.00")))
    whole = {r["payment_id"]: r for r in accounts.latest_tracker(trackers).collect()}
    assert {p: (r["id"], r["amount_paid"]) for p, r in whole.items()} == {5: (2, D("1.00")), 6: (3, None)}
    for columns in (["id"], ["amount_paid"], ["payto", "profit"], ["notes", "id"]):
        part = accounts.latest_tracker(trackers, columns)
        assert {*part.columns} == {"payment_id", *columns}
        assert {r["payment_id"]: r.asDict() for r in part.collect()} == {
            p: {c: r[c] for c in part.columns} for p, r in whole.items()}


def settlement_catalog(spark):
    bookings = frame(spark, "car_bookings", dict(id=1, user_id=5, price=D("1000.00"), status="Cancelled by user", delivery_type=1))
    pay = frame(spark, "payment", dict(id=10, booking_id=1, vendor_id=6, amount=D("540.00"), status="SUCCESS", row_status=0,
                                       gateway_order_id="o1", gateway_payment_id="1"),
                dict(id=11, booking_id=None, vendor_id=None, amount=None, status="SUCCESS", row_status=0))
    replies = frame(spark, "gateway_responses", dict(order_id="o1", http_status=200,
                                                     body='[{"cf_payment_id":1,"payment_status":"SUCCESS","payment_amount":534.82}]'))
    trackers = frame(spark, "payment_tracker", dict(id=4, payment_id=10, payto=5, amount_paid=D("100.00")),
                     dict(id=9, payment_id=10, payto=5, amount_paid=D("300.00"), notes="x"))
    return empty_catalog(spark, car_bookings=bookings, payment=pay, gateway_responses=replies, payment_tracker=trackers)


def test_settlement_and_orphan(spark):
    ledger = payouts.payout_ledger(settlement_catalog(spark))
    rows = {r["payment_id"]: r for r in ledger.collect()}
    assert rows[10]["remaining_amount"] == D("700.000") and rows[10]["profit"] == D("234.82")
    assert rows[10]["payment_tracker_id"] == 9 and rows[10]["delivery_type"] == "Home Delivery"
    o = rows[11]
    assert (o["vendor_name"], o["customer_name"], o["total_amount"], o["booking_status"], o["delivery_type"]) == (
        "Unknown vendor", "Unknown customer", D("0.00"), "Unknown", "Not set")
    s = {r["payment_id"]: r for r in payouts.settlement_amounts(ledger).collect()}[10]
    assert (s["overall_total"], s["customer_paid_vendor"], s["platform_payable"]) == (D("1234.82"), D("700.00"), D("300.00"))
    a = {r["payment_id"]: r for r in payouts.advance_reconciliation(ledger).collect()}[10]
    assert (a["calculated_gap"], a["stored_gap"]) == (D("0.000"), D("5.18"))
    p = {r["payment_id"]: r for r in payouts.payout_proposals(ledger).collect()}[10]
    assert (p["proposed_amount"], p["proposed_target"]) == (D("300.00"), "user")


def test_statements_on_no_rows_and_odd_trips(spark):
    ledger = payouts.payout_ledger(settlement_catalog(spark))
    empty = statements.payment_statement(ledger.limit(0)).collect()
    assert len(empty) == 1 and empty[0]["is_total"] and empty[0]["overall_total"] == D("0.00")
    bookings = frame(spark, "car_bookings",
                     dict(id=1, start_date_time=TS(2025, 1, 2, 10), end_date_time=TS(2025, 1, 1, 10)),
                     dict(id=2, start_date_time=TS(2025, 1, 2, 10), end_date_time=None))
    pay = frame(spark, "payment", *[dict(id=i, booking_id=i, vendor_id=3, status="SUCCESS", row_status=0) for i in (1, 2)])
    users = frame(spark, "users", dict(id=3, name=" Acme "))
    t = empty_catalog(spark, car_bookings=bookings, payment=pay, users=users)
    rows = statements.vendor_trip_statement(payouts.payout_ledger(t), "acme").collect()
    hours = {r["payment_id"]: r["duration_hours"] for r in rows if not r["is_total"]}
    assert hours == {1: D("0.00"), 2: None}
    assert rows[-1]["is_total"] and rows[-1]["total_price"] == D("0.00")


def test_statement_of_odd_payments(spark):
    """No trip start, no trip, equal starts, and payout records without an amount or a gateway amount to compare."""
    t = empty_catalog(
        spark, car_bookings=frame(spark, "car_bookings", dict(id=1, start_date_time=TS(2025, 1, 2, 10), price=D("100.00")),
                                  dict(id=2, start_date_time=TS(1969, 12, 31)), dict(id=3)),
        payment=frame(spark, "payment", *[dict(id=i, booking_id=b, gateway_order_id=o, status="SUCCESS", row_status=0)
                                          for i, b, o in ((5, 1, "o"), (4, 1, None), (4, 1, None), (3, None, "o"), (2, 3, None), (1, 2, "o"))]),
        gateway_responses=frame(spark, "gateway_responses", dict(order_id="o", http_status=200, body='[{"payment_amount":9}]')),
        payment_tracker=frame(spark, "payment_tracker", dict(id=1, payment_id=5, amount_paid=D("4.00")), dict(id=2, payment_id=4, amount_paid=D("4.00")),
                              dict(id=3, payment_id=3)))
    rows = statements.payment_statement(payouts.payout_ledger(t)).collect()
    assert [(r["payment_id"], r["payment_status"], r["amount_paid"], r["profit"]) for r in rows] == [
        (1, "Unpaid", None, None), (2, "Unpaid", None, None), (3, "Paid", None, None), (4, "Paid", D("4.00"), None),
        (5, "Paid", D("4.00"), D("5.00")), (None, None, D("8.00"), D("5.00"))]
    assert [r["from_date"] for r in rows[:3]] == ["31 Dec 1969, 12:00 AM", "Not set", "Not set"]


def test_indian_grouping(spark):
    df = spark.createDataFrame([(D("12345678.50"),), (None,), (D("-1234.00"),)], "v decimal(18,2)")
    from rentalytics.functions.columns import indian_rupees

    assert [r[0] for r in df.select(indian_rupees("v")).collect()] == ["₹1,23,45,678.50", "-", "-₹1,234.00"]


def test_period_sales_overlap_and_empty(spark):
    users = frame(spark, "users", dict(id=1, created_on=TS(2025, 3, 5)))
    roles = frame(spark, "user_roles", dict(user_id=1, role_id=2))
    t = empty_catalog(spark, users=users, user_roles=roles)
    rows = {r["label"]: r["total_new_vendors"] for r in summary.period_sales(
        t, [("a", "2025-03-01", "2025-03-31"), ("b", "2025-03-05", "2025-03-05"), ("c", "2025-04-10", "2025-04-01")]).collect()}
    assert rows == {"a": 1, "b": 1, "c": 0}


def test_sales_report_month_boundary():
    today = summary.report_today("2025-06-30 19:00:00", "Asia/Kolkata")
    assert today == dt.date(2025, 7, 1)
    assert summary.sales_periods(today) == [("Yesterday's Report", dt.date(2025, 6, 30), dt.date(2025, 6, 30)),
                                            ("This Month to Date", dt.date(2025, 7, 1), dt.date(2025, 7, 1))]


def test_cash_position_on_empty_tables(spark):
    row = accounts.account_summary(empty_catalog(spark)).collect()[0]
    assert all(v == D("0.00") for v in row.asDict().values())
    dash = summary.dashboard_summary(empty_catalog(spark)).collect()[0]
    assert dash["total_bookings"] == 0 and dash["gross_earnings"] == D("0.00")
