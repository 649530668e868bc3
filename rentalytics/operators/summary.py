"""All-time KPIs, sales figures per period and the scheduled sales report.

People are counted three different ways, each on purpose:

* by primary role, once per person (sign-ups and deletions per day, period sales);
* once per role held, from role grants alone (dashboard totals);
* once per role held, only for people present in ``users`` (the sales report totals).
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_OUT, as_date, sum_money, within_days, word_is
from ..settings import (CUSTOMER_ROLE, MONTH_TO_DATE_LABEL, REPORT_ZONE, VENDOR_ROLE,
                        YESTERDAY_LABEL)
from .combine import attach_constants, side_by_side
from ..functions.frames import literal_frame
from .daily import calendar
from .payments import booking_payments, created_payments, primary_role


def role_flags(user_roles: DataFrame) -> DataFrame:
    """Per person: whether any grant (any row_status) is the customer or vendor role."""
    return (
        user_roles.filter(F.col("user_id").isNotNull()
                          & F.col("role_id").isin(CUSTOMER_ROLE, VENDOR_ROLE))
        .groupBy("user_id")
        .agg(F.max((F.col("role_id") == CUSTOMER_ROLE).cast("int")).alias("is_customer"),
             F.max((F.col("role_id") == VENDOR_ROLE).cast("int")).alias("is_vendor"))
    )


def _count_flags(flags: DataFrame, customers: str, vendors: str) -> DataFrame:
    return flags.agg(F.coalesce(F.sum("is_customer"), F.lit(0)).cast("bigint").alias(customers),
                     F.coalesce(F.sum("is_vendor"), F.lit(0)).cast("bigint").alias(vendors))


def booking_totals(payment: DataFrame, car_bookings: DataFrame) -> DataFrame:
    """Distinct paid bookings and their successful payment total, all time."""
    paid = booking_payments(payment, car_bookings)
    return paid.agg(F.count("*").alias("total_bookings"),
                    sum_money("revenue").alias("gross_earnings"))


def role_totals(user_roles: DataFrame) -> DataFrame:
    """People holding the customer role and the vendor role; both roles count in both."""
    return _count_flags(role_flags(user_roles), "total_customers", "total_vendors")


def pending_amount(payment: DataFrame) -> DataFrame:
    """Sum of live payments still in CREATED status; bookings are not consulted."""
    return created_payments(payment).agg(sum_money("amount").alias("pending_amount"))


def deleted_people(deleted_accounts: DataFrame) -> DataFrame:
    return deleted_accounts.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def deleted_totals(deleted_accounts: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Distinct deleted people per role held; repeated deletions count once."""
    flags = deleted_people(deleted_accounts).join(role_flags(user_roles), "user_id", "inner")
    return _count_flags(flags, "total_deleted_customers", "total_deleted_vendors")


def dashboard_summary(t) -> DataFrame:
    """One row of all-time KPIs."""
    bookings = booking_totals(t.payment, t.car_bookings)
    roles = role_totals(t.user_roles)
    deleted = deleted_totals(t.deleted_accounts, t.user_roles)
    pending = pending_amount(t.payment)
    row = side_by_side(bookings, roles, deleted, pending)
    return row.select("total_bookings", "total_customers", "total_vendors",
                      "total_deleted_customers", "total_deleted_vendors", "gross_earnings",
                      "pending_amount")


def daily_sales_facts(t, start, end) -> DataFrame:
    """Sparse per-day facts for sales figures between two days.

    Columns: day, new_users, new_vendors (sign-ups by primary role), bookings (paid
    existing bookings by creation day) and revenue (their successful payments).
    """
    people = t.users.filter(within_days("created_on", start, end)).select(
        F.col("id").alias("user_id"), F.to_date("created_on").alias("day"))
    signups = people.join(primary_role(t.user_roles), "user_id", "inner").groupBy("day").agg(
        F.count_if(F.col("role_id") == CUSTOMER_ROLE).alias("new_users"),
        F.count_if(F.col("role_id") == VENDOR_ROLE).alias("new_vendors"))
    bookings = t.car_bookings.filter(within_days("created_on", start, end))
    paid = booking_payments(t.payment, bookings).groupBy(F.to_date("created_on").alias("day")).agg(
        F.count("*").alias("bookings"), F.sum("revenue").alias("revenue"))
    return signups.join(paid, "day", "full")


def periods_frame(spark, periods) -> DataFrame:
    rows = [(str(label), as_date(lo), as_date(hi)) for label, lo, hi in periods]
    return literal_frame(spark, rows, "label string, from_date date, to_date date")


def period_sales(t, periods) -> DataFrame:
    """Sales figures per labelled day range; ranges may overlap; empty ranges give zeros.

    Facts are first reduced to one row per day over the outer bounds of all ranges;
    each range is then the sum of its days. A booking or sign-up has one day, so the
    sums of daily distinct counts are the range's distinct counts.
    """
    spark = t.spark
    plist = [(label, as_date(lo), as_date(hi)) for label, lo, hi in periods]
    pf = periods_frame(spark, plist)
    valid = [p for p in plist if p[1] <= p[2]]
    out_cols = ["total_new_users", "total_new_vendors", "total_bookings", "total_revenue"]
    if valid:
        lo = min(p[1] for p in valid)
        hi = max(p[2] for p in valid)
        facts = daily_sales_facts(t, lo, hi)
        # One row per (range, day); its size is set by the parameters, not the data.
        range_days = pf.filter(F.col("from_date") <= F.col("to_date")).select(
            "label", F.explode(F.sequence("from_date", "to_date")).alias("day"))
        per_range = F.broadcast(range_days).join(facts, "day", "inner").groupBy("label").agg(
            F.sum("new_users").alias("total_new_users"),
            F.sum("new_vendors").alias("total_new_vendors"),
            F.sum("bookings").alias("total_bookings"),
            F.sum("revenue").alias("total_revenue"))
        joined = pf.join(per_range, "label", "left")
    else:
        joined = pf
        for c in out_cols:
            joined = joined.withColumn(c, F.lit(None))
    return joined.select(
        "label", "from_date", "to_date",
        F.coalesce("total_new_users", F.lit(0)).cast("bigint").alias("total_new_users"),
        F.coalesce("total_new_vendors", F.lit(0)).cast("bigint").alias("total_new_vendors"),
        F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce("total_revenue", F.lit(0)).cast(MONEY_OUT).alias("total_revenue"),
    )


def overall_totals(t) -> DataFrame:
    """All-time people, paid bookings and deleted people; people must exist in users."""
    known = t.users.select(F.col("id").alias("user_id"))
    flags = role_flags(t.user_roles).join(known, "user_id", "left_semi")
    people = _count_flags(flags, "overall_customers", "overall_vendors")
    bookings = booking_payments(t.payment, t.car_bookings).agg(
        F.count("*").alias("overall_bookings"))
    deleted = _count_flags(deleted_people(t.deleted_accounts).join(flags, "user_id", "inner"),
                           "overall_deleted_customers", "overall_deleted_vendors")
    row = side_by_side(people, bookings, deleted)
    return row.select("overall_customers", "overall_vendors", "overall_bookings",
                      "overall_deleted_customers", "overall_deleted_vendors")


def report_today(now_utc, zone: str = REPORT_ZONE) -> _dt.date:
    """The calendar day in the report zone at the given UTC instant."""
    now = now_utc if isinstance(now_utc, _dt.datetime) else _dt.datetime.fromisoformat(str(now_utc))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return now.astimezone(ZoneInfo(zone)).date()


def sales_periods(today: _dt.date):
    """Yesterday, and the first of today's month to today; on the 1st they do not overlap."""
    yesterday = today - _dt.timedelta(days=1)
    return [(YESTERDAY_LABEL, yesterday, yesterday),
            (MONTH_TO_DATE_LABEL, today.replace(day=1), today)]


def sales_report(t, now_utc, zone: str = REPORT_ZONE) -> DataFrame:
    """The daily sales report: yesterday and month to date, with all-time totals."""
    today = report_today(now_utc, zone)
    rows = period_sales(t, sales_periods(today))
    return attach_constants(rows, overall_totals(t)).orderBy(
        F.when(F.col("label") == YESTERDAY_LABEL, 0).otherwise(1))


def sales_report_backfill(t, start, end) -> DataFrame:
    """The sales report's two period rows for every report day from start to end.

    Daily facts are computed once over the whole span; month-to-date figures are
    running sums within each month, and yesterday's figures are the previous day's.
    """
    first, last = as_date(start), as_date(end)
    lo = min(first - _dt.timedelta(days=1), first.replace(day=1))
    measures = ["new_users", "new_vendors", "bookings", "revenue"]
    facts = daily_sales_facts(t, lo, last)
    dense = calendar(t.spark, lo, last, "day").join(facts, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in measures])
    # Running sums within each month: a window partitioned by month over at most 31 days.
    month = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # The previous day's figures, by joining the calendar to itself shifted one day.
    yesterday = dense.select(F.date_add("day", 1).alias("day"),
                             *[F.col(c).alias(f"y_{c}") for c in measures])
    enriched = dense.select(
        "day", *[F.sum(c).over(month).alias(f"mtd_{c}") for c in measures],
    ).join(yesterday, "day", "left").filter(
        (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))

    def rows(prefix: str, label: str, from_date, to_date):
        return enriched.select(
            F.col("day").alias("report_day"), F.lit(label).alias("label"),
            from_date.alias("from_date"), to_date.alias("to_date"),
            *[F.coalesce(F.col(f"{prefix}{c}"), F.lit(0)).cast(dtype).alias(out)
              for c, out, dtype in (("new_users", "total_new_users", "bigint"),
                                    ("new_vendors", "total_new_vendors", "bigint"),
                                    ("bookings", "total_bookings", "bigint"),
                                    ("revenue", "total_revenue", MONEY_OUT))],
        )

    yesterday_rows = rows("y_", YESTERDAY_LABEL, F.date_sub("day", 1), F.date_sub("day", 1))
    month_rows = rows("mtd_", MONTH_TO_DATE_LABEL, F.trunc("day", "month"), F.col("day"))
    return yesterday_rows.unionByName(month_rows)


def completed_booking_sample(car_bookings: DataFrame, n: int = 3) -> DataFrame:
    """A few completed bookings with their creation time, date and day text."""
    done = car_bookings.filter(word_is("status", "Complete successfully"))
    return done.orderBy("id").limit(n).select(
        "id", "created_on", F.to_date("created_on").alias("created_date"),
        F.date_format("created_on", "yyyy-MM-dd").alias("created_day"))
