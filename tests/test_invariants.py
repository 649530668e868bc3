"""Relations that must hold between reports computed independently."""

from decimal import Decimal

from pyspark.sql import functions as F

from rentalytics.operators import accounts, daily, fleet, payments, payouts, subscriptions, summary
from rentalytics.sources.tables import Tables


def test_day_wise_totals_equal_period_sales(spark, sf001):
    t = Tables(spark, sf001)
    totals = daily.day_wise_totals(daily.day_wise_analytics(t, "2025-01-01", "2025-03-31")).collect()[0]
    period = summary.period_sales(t, [("q", "2025-01-01", "2025-03-31")]).collect()[0]
    assert (totals["total_bookings"], totals["total_users"], totals["total_vendors"], totals["total_revenue"]) == (
        period["total_bookings"], period["total_new_users"], period["total_new_vendors"], period["total_revenue"])


def test_ledger_has_one_row_per_successful_payment(spark, sf001):
    t = Tables(spark, sf001)
    ledger = payouts.payout_ledger(t)
    assert ledger.count() == payments.successful_payments(t.payment).count() == ledger.select("payment_id").distinct().count()


def test_subscription_revenue_equals_list_total(spark, sf001):
    t = Tables(spark, sf001)
    revenue = accounts.subscription_revenue(t.subscriptions).collect()[0][0]
    kpis = subscriptions.subscription_kpis(subscriptions.subscription_list(t.subscriptions, t.users)).collect()[0]
    assert revenue == kpis["total_amount"]


def test_presence_segments_partition_the_listing(spark, sf001):
    rows = fleet.vendor_listings(Tables(spark, sf001), "2025-06-30", ordered=False)
    segments = fleet.car_presence_segments(rows).collect()
    assert sum(r["rows"] for r in segments) == rows.count()
    parts = [fleet.filter_vendor_listings(rows, s).count() for s in ("NoCar", "OnboardNotListed", "HasCar")]
    assert sum(parts) == rows.count()


def test_vendor_summaries_add_up_to_unfiltered_kpis(spark, sf001):
    ledger = payouts.payout_ledger(Tables(spark, sf001))
    per_vendor = payouts.vendor_payout_summary(ledger)
    sums = per_vendor.agg(*[F.sum(c).alias(c) for c in per_vendor.columns if c != "vendor_id"]).collect()[0]
    kpis = payouts.payout_kpis(ledger).collect()[0]
    assert {k: Decimal(v) if not isinstance(v, int) else v for k, v in sums.asDict().items()} == kpis.asDict()


def test_daily_series_agree_with_day_wise(spark, sf001):
    t = Tables(spark, sf001)
    series = {r["day"]: r["count"] for r in daily.daily_bookings_series(t, "2025-03-31", 30).collect()}
    earnings = {r["day"]: r["total_amount"] for r in daily.daily_earnings_series(t, "2025-03-31", 30).collect()}
    day_wise = {r["date"]: r for r in daily.day_wise_preset(t, "last_30_days", "2025-03-31").collect()}
    assert series.keys() == day_wise.keys() == earnings.keys()
    assert all(series[d] == day_wise[d]["total_bookings"] and earnings[d] == day_wise[d]["total_revenue"] for d in series)


def test_account_summary_is_built_from_its_parts(spark, sf001):
    t = Tables(spark, sf001)
    row = accounts.account_summary(t).collect()[0]
    balance = accounts.payout_balance(t.payment, t.payment_tracker).collect()[0]
    ledger = accounts.ledger_totals(t.account_transactions).collect()[0]
    assert row["total_profit"] == balance["total_profit"] and row["money_added"] == ledger["money_added"]
    assert row["overall_total"] == row["total"] - row["expense"]


def test_sales_backfill_equals_each_morning_run(spark, sf001):
    import datetime as dt

    t = Tables(spark, sf001)
    back = {(r["report_day"], r["label"]): r.asDict() for r in
            summary.sales_report_backfill(t, "2025-02-27", "2025-03-02").collect()}
    assert len(back) == 8
    day = dt.date(2025, 2, 27)
    while day <= dt.date(2025, 3, 2):
        for row in summary.period_sales(t, summary.sales_periods(day)).collect():
            got = back[(day, row["label"])]
            assert {k: got[k] for k in row.asDict()} == row.asDict(), (day, row["label"])
        day += dt.timedelta(days=1)


def test_statement_rows_come_in_trip_order_with_the_total_last(spark, sf001):
    import datetime as dt

    from rentalytics.operators import statements

    ledger = payouts.payout_ledger(Tables(spark, sf001))
    starts = {r["payment_id"]: r["booking_start_date"] or dt.datetime(1970, 1, 1)
              for r in ledger.select("payment_id", "booking_start_date").collect()}
    rows = statements.payment_statement(ledger).collect()
    assert rows[-1]["is_total"] and not any(r["is_total"] for r in rows[:-1])
    ids = [r["payment_id"] for r in rows[:-1]]
    assert ids == sorted(starts, key=lambda p: (starts[p], p))
