"""Day-by-day reports: sign-ups, paid bookings, revenue and deletions.

Every measure is computed as a sparse per-day aggregate and then aligned on a dense
calendar. The calendar is generated from the range (its size is the number of days,
known before the job runs), so it is the side that gets broadcast.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_OUT, as_date, sum_money, within_days
from ..settings import CUSTOMER_ROLE, DEFAULT_SERIES_DAYS, REPORT_HOUR, VENDOR_ROLE
from .payments import booking_payments, primary_role, successful_booking_payments, successful_payments

DAY_WISE_MEASURES = [
    ("total_bookings", "bigint"),
    ("total_users", "bigint"),
    ("total_vendors", "bigint"),
    ("total_revenue", "decimal(38,2)"),
    ("total_profit", "decimal(38,2)"),
    ("deleted_users", "bigint"),
    ("deleted_vendors", "bigint"),
]


def day_count(start, end) -> int:
    return max(0, (as_date(end) - as_date(start)).days + 1)


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from start to end inclusive; no rows when start > end."""
    lo = as_date(start)
    n = day_count(lo, end)
    return spark.range(0, n, 1, numPartitions=1).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias(name))


def fill_days(spark: SparkSession, daily: DataFrame, start, end, day_col: str = "day",
              zeros: dict[str, str] | None = None) -> DataFrame:
    """Align a sparse per-day frame on the dense calendar, with 0 for missing measures.

    ``zeros`` maps measure columns to their output type; days outside the range drop out.
    """
    spine = calendar(spark, start, end, day_col)
    measures = zeros or {c: None for c in daily.columns if c != day_col}
    joined = spine.join(daily, day_col, "left")
    out = [F.col(day_col)]
    for c, dtype in measures.items():
        v = F.coalesce(F.col(c), F.lit(0))
        out.append((v.cast(dtype) if dtype else v).alias(c))
    return joined.select(*out)


def role_counts(people: DataFrame, roles: DataFrame, day_col: str, customers: str,
                vendors: str) -> DataFrame:
    """Per day: people counted once by primary role; people with no role count nowhere."""
    joined = people.join(roles, "user_id", "left")
    return joined.groupBy(day_col).agg(
        F.count_if(F.col("role_id") == CUSTOMER_ROLE).alias(customers),
        F.count_if(F.col("role_id") == VENDOR_ROLE).alias(vendors),
    )


def daily_registrations(users: DataFrame, user_roles: DataFrame, start, end) -> DataFrame:
    """New customers and vendors per sign-up day in the range (sparse).

    A day appears when anyone signed up on it, even a person with no role.
    """
    people = users.filter(within_days("created_on", start, end)).select(
        F.col("id").alias("user_id"), F.to_date("created_on").alias("day"))
    return role_counts(people, primary_role(user_roles), "day", "total_users", "total_vendors")


def daily_deletions(deleted_accounts: DataFrame, user_roles: DataFrame, start, end) -> DataFrame:
    """Deletion rows per day in the range by primary role (rows, not distinct people)."""
    rows = deleted_accounts.filter(within_days("deleted_on", start, end)).select(
        "user_id", F.to_date("deleted_on").alias("day"))
    return role_counts(rows, primary_role(user_roles), "day", "deleted_users", "deleted_vendors")


def daily_booking_revenue(payment: DataFrame, car_bookings: DataFrame, start, end) -> DataFrame:
    """Per booking-creation day: paid bookings, their payment total, their prices (sparse).

    The booking's creation day dates its revenue, so a late payment changes an
    earlier day. Each booking's price counts once, NULL as 0.
    """
    bookings = car_bookings.filter(within_days("created_on", start, end))
    paid = booking_payments(payment, bookings)
    return paid.groupBy(F.to_date("created_on").alias("day")).agg(
        F.count("*").alias("total_bookings"),
        sum_money("revenue").alias("total_revenue"),
        sum_money(F.coalesce(F.col("price"), F.lit(0))).alias("total_profit"),
    )


def day_wise_analytics(t, start, end) -> DataFrame:
    """Dense day-by-day report of bookings, revenue, booking value, sign-ups and deletions.

    ``t`` is a ``Tables`` catalog. One row per day from start to end; none if start > end.
    """
    spark = t.spark
    revenue = daily_booking_revenue(t.payment, t.car_bookings, start, end)
    signups = daily_registrations(t.users, t.user_roles, start, end)
    deletions = daily_deletions(t.deleted_accounts, t.user_roles, start, end)
    spine = calendar(spark, start, end, "date")
    joined = (
        spine.join(revenue.withColumnRenamed("day", "date"), "date", "left")
        .join(signups.withColumnRenamed("day", "date"), "date", "left")
        .join(deletions.withColumnRenamed("day", "date"), "date", "left")
    )
    return joined.select(
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c) for c, dtype in DAY_WISE_MEASURES],
    )


def day_wise_totals(day_wise: DataFrame) -> DataFrame:
    """The seven measures summed over the report's rows; zeros on no rows."""
    return day_wise.agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(dtype).alias(c) for c, dtype in DAY_WISE_MEASURES
    ])


def preset_range(preset: str, anchor) -> tuple[_dt.date, _dt.date]:
    """Bounds of a preset: the 30 days ending on the anchor, or the month before or after.

    Months step from the first of the anchor's month, so 31 January is followed by February.
    """
    a = as_date(anchor)
    if preset == "last_30_days":
        return a - _dt.timedelta(days=29), a
    first = a.replace(day=1)
    if preset == "previous_month":
        end = first - _dt.timedelta(days=1)
        return end.replace(day=1), end
    if preset == "next_month":
        nxt = (first + _dt.timedelta(days=32)).replace(day=1)
        after = (nxt + _dt.timedelta(days=32)).replace(day=1)
        return nxt, after - _dt.timedelta(days=1)
    raise ValueError(f"unknown preset {preset!r}")


def day_wise_preset(t, preset: str, anchor) -> DataFrame:
    """The day-wise report over a preset range (see ``preset_range``)."""
    start, end = preset_range(preset, anchor)
    return day_wise_analytics(t, start, end)


def series_days(days) -> int:
    """The series length: a positive whole number, else the default of 14."""
    try:
        value = float(days)
    except (TypeError, ValueError):
        return DEFAULT_SERIES_DAYS
    if value != value or value <= 0 or not value.is_integer():
        return DEFAULT_SERIES_DAYS
    return int(value)


def daily_bookings_series(t, as_of, days=DEFAULT_SERIES_DAYS) -> DataFrame:
    """Distinct paid bookings per booking-creation day over the last N days ending on as_of.

    ``total_amount`` is always 0 in this series, as in the source report.
    """
    n = series_days(days)
    end = as_date(as_of)
    start = end - _dt.timedelta(days=n - 1)
    bookings = t.car_bookings.filter(within_days("created_on", start, end))
    paid = booking_payments(t.payment, bookings)
    daily = paid.groupBy(F.to_date("created_on").alias("day")).agg(F.count("*").alias("count"))
    out = fill_days(t.spark, daily, start, end, "day", {"count": "bigint"})
    return out.withColumn("total_amount", F.lit(0).cast(MONEY_OUT))


def daily_earnings_series(t, as_of, days=DEFAULT_SERIES_DAYS) -> DataFrame:
    """Successful payment totals per booking-creation day over the last N days.

    ``count`` is always 0 in this series, as in the source report.
    """
    n = series_days(days)
    end = as_date(as_of)
    start = end - _dt.timedelta(days=n - 1)
    bookings = t.car_bookings.filter(within_days("created_on", start, end))
    paid = booking_payments(t.payment, bookings)
    daily = paid.groupBy(F.to_date("created_on").alias("day")).agg(
        sum_money("revenue").alias("total_amount"))
    out = fill_days(t.spark, daily, start, end, "day", {"total_amount": "decimal(38,2)"})
    return out.select("day", F.lit(0).cast("bigint").alias("count"), "total_amount")


def payment_day_totals(payment: DataFrame, start, end) -> DataFrame:
    """Successful payments per payment day (sparse): distinct ids and their amount."""
    pay = successful_payments(payment.filter(within_days("created_on", start, end)))
    return pay.groupBy(F.to_date("created_on").alias("day")).agg(
        F.count("*").alias("payments"), sum_money("amount").alias("amount"))


def filled_payment_days(t, start, end) -> DataFrame:
    """Dense calendar of successful payment counts and amounts by payment day."""
    daily = payment_day_totals(t.payment, start, end)
    return fill_days(t.spark, daily, start, end, "day",
                     {"payments": "bigint", "amount": "decimal(38,2)"})


def sales_report_restatement(t, start, end) -> DataFrame:
    """Per booking day: bookings and revenue as next morning's sales report gave them, and as of now.

    A payment was known to the report if it was made before REPORT_HOUR of the day after the
    booking; one without a time counts only as of now. Dense: one row per day from start to end.
    """
    bookings = t.car_bookings.filter(within_days("created_on", start, end))
    day = F.to_date("created_on")
    reported_at = F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(REPORT_HOUR))
    paid = successful_booking_payments(t.payment, bookings).withColumn(
        "early", F.coalesce(F.col("paid_on") < reported_at, F.lit(False)))
    per_booking = paid.groupBy("booking_id", day.alias("day")).agg(
        F.max("early").alias("reported"), sum_money("amount").alias("revenue"),
        sum_money(F.when(F.col("early"), F.col("amount"))).alias("early_revenue"))
    days = per_booking.groupBy("day").agg(
        F.count_if("reported").alias("reported_bookings"), sum_money("early_revenue").alias("reported_revenue"),
        F.count("*").alias("current_bookings"), sum_money("revenue").alias("current_revenue"))
    kinds = {"reported_bookings": "bigint", "reported_revenue": MONEY_OUT,
             "current_bookings": "bigint", "current_revenue": MONEY_OUT}
    return fill_days(t.spark, days, start, end, zeros=kinds).select(
        "*", (F.col("current_bookings") - F.col("reported_bookings")).alias("bookings_change"),
        (F.col("current_revenue") - F.col("reported_revenue")).cast(MONEY_OUT).alias("revenue_change"))


def _median_of_eight(values):
    """The mean of the middle two of eight amounts, not rounded."""
    ordered = F.array_sort(values)
    return ((ordered[3] + ordered[4]) * F.lit(Decimal("0.5"))).cast("decimal(38,4)")


def unusual_days(payment: DataFrame, car_bookings: DataFrame, start, end) -> DataFrame:
    """Days whose revenue lies further from usual than five times the usual distance.

    What is usual for a day is the median revenue of the eight same weekdays before it, and the median distance from that;
    days without eight of them in the range are not judged. Only the range's days, one row each, are compared.
    """
    revenue = daily_booking_revenue(payment, car_bookings, start, end).select("day", F.col("total_revenue").cast("decimal(30,2)").alias("total_revenue"))
    days = fill_days(payment.sparkSession, revenue, start, end, zeros={"total_revenue": "decimal(30,2)"})
    earlier = Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-8, -1)
    days = days.withColumn("earlier", F.collect_list("total_revenue").over(earlier))
    days = days.withColumn("usual_revenue", F.when(F.size("earlier") == 8, _median_of_eight(F.col("earlier"))))
    usual = F.col("usual_revenue").cast("decimal(32,4)")
    days = days.withColumn("spread", F.when(F.size("earlier") == 8, _median_of_eight(F.transform("earlier", lambda x: F.abs(x - usual)))))
    far = F.abs(F.col("total_revenue") - usual) > 5 * F.col("spread").cast("decimal(32,4)")
    return days.select("day", F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"), "usual_revenue", "spread", F.coalesce(far, F.lit(False)).alias("unusual"))
