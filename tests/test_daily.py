import datetime as dt
from decimal import Decimal


from rentalytics.operators import daily
from rentalytics.plans import reports, sql_statements
from rentalytics.sources.tables import Tables

from helpers import diff, duck_rows, same_bag, spark_rows


def test_day_wise_matches_sql(spark, sf001):
    df = reports.day_wise_analytics(spark, sf001)
    got = spark_rows(df)
    want = duck_rows(sf001, sql_statements.statement("day_wise_analytics"))
    assert len(got) == 90
    assert same_bag(got, want), diff(got, want)
    assert any(r[1] for r in got) and any(r[2] for r in got)


def test_day_wise_schema(spark, sf0001):
    df = reports.day_wise_analytics(spark, sf0001)
    assert [f.name for f in df.schema.fields] == [
        "date", "total_bookings", "total_users", "total_vendors", "total_revenue",
        "total_profit", "deleted_users", "deleted_vendors"]
    assert df.schema["total_revenue"].dataType.simpleString() == "decimal(38,2)"


def test_reversed_range_is_empty(spark, sf0001):
    t = Tables(spark, sf0001)
    assert daily.day_wise_analytics(t, "2025-03-10", "2025-03-01").count() == 0
    totals = daily.day_wise_totals(daily.day_wise_analytics(t, "2025-03-10", "2025-03-01")).collect()
    assert totals[0]["total_bookings"] == 0 and totals[0]["total_revenue"] == Decimal("0.00")


def test_preset_ranges():
    assert daily.preset_range("last_30_days", "2025-03-31") == (dt.date(2025, 3, 2), dt.date(2025, 3, 31))
    assert daily.preset_range("previous_month", "2025-03-31") == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert daily.preset_range("next_month", "2025-01-31") == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert daily.preset_range("next_month", "2024-12-15") == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def test_series_days():
    assert daily.series_days(2) == 2
    assert daily.series_days("7.0") == 7
    for bad in (0, -1, 2.5, "x", None, float("nan")):
        assert daily.series_days(bad) == 14
