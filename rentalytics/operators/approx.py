"""Approximate dashboard figures for very large tables.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch per group and only sketches cross the shuffle, instead of
every distinct value. For small counts the sketch keeps exact coupons, so small days
are counted exactly. Quantiles use ``percentile_approx``, which returns actual values
with a rank error of at most n / accuracy. Money sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import sum_money, within_days
from .combine import side_by_side
from .daily import calendar
from .payments import booking_payments, created_payments, successful_payments
from .summary import deleted_people

# log2 of the sketch register count: 2^14 registers give about 0.8% relative error,
# 2^16 about 0.4%.
DAILY_SKETCH_LG_K = 14
TOTALS_SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c, lg_k: int) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")


def approx_daily_paying_customers(payment: DataFrame, car_bookings: DataFrame, start, end) -> DataFrame:
    """Per booking-creation day: estimated distinct paying customers, exact paid bookings."""
    bookings = car_bookings.filter(within_days("created_on", start, end))
    paid = booking_payments(payment, bookings)
    return paid.groupBy(F.to_date("created_on").alias("day")).agg(
        distinct_estimate(F.col("user_id"), DAILY_SKETCH_LG_K).alias("paying_customers"),
        F.count("*").cast("bigint").alias("paid_bookings"))


def customer_summaries(payment: DataFrame, car_bookings: DataFrame, start, end) -> DataFrame:
    """One row for each day of a range: ``customers``, a mergeable sketch of its paying customers, NULL without any."""
    bookings = car_bookings.filter(within_days("created_on", start, end) & F.col("user_id").isNotNull())
    found = booking_payments(payment, bookings).groupBy(F.to_date("created_on").alias("day")).agg(
        F.hll_sketch_agg("user_id", TOTALS_SKETCH_LG_K).alias("customers"))
    return calendar(payment.sparkSession, start, end).join(found, "day", "left")


def _days(first, last) -> F.Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def active_customers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct paying customers of each range of days (from_day, to_day), from daily summaries alone.

    Days are merged into months first. A range then takes the months that it holds whole and the single days around
    them, so long ranges merge few sketches. Days without a summary count as days without customers.
    """
    merged = F.when(F.count("customers") > 0, F.hll_union_agg("customers"))
    months = summaries.groupBy(F.trunc("day", "month").alias("day")).agg(merged.alias("customers"))
    parts = summaries.select(F.lit(False).alias("whole"), "day", "customers").unionByName(months.withColumn("whole", F.lit(True)))
    # The range's first whole month, and the first day after its last one.
    first = F.when(F.dayofmonth("from_day") == 1, F.col("from_day")).otherwise(F.date_add(F.last_day("from_day"), 1))
    after = F.trunc(F.date_add("to_day", 1), "month")
    split = ranges.distinct().withColumn("first", first).withColumn("after", F.greatest(after, "first"))
    single = F.array_union(_days(F.col("from_day"), F.least(F.date_sub("first", 1), "to_day")), _days(F.col("after"), F.col("to_day")))
    month = F.filter(_days(F.col("first"), F.date_sub("after", 1)), lambda d: F.dayofmonth(d) == 1)
    pieces = F.concat(F.transform(single, lambda d: F.struct(F.lit(False).alias("whole"), d.alias("day"))),
                      F.transform(month, lambda d: F.struct(F.lit(True).alias("whole"), d.alias("day"))))
    asked = split.select("from_day", "to_day", F.inline_outer(pieces))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return asked.join(parts, ["whole", "day"], "left").groupBy("from_day", "to_day").agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias("customers"))


def approx_vendor_payment_quantiles(payment: DataFrame) -> DataFrame:
    """Per vendor: exact count of successful payments, approximate median and 90th percentile."""
    pay = successful_payments(payment).filter(F.col("vendor_id").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return pay.groupBy("vendor_id").agg(F.count("*").cast("bigint").alias("payments"), q.alias("q")).select(
        "vendor_id", "payments", F.col("q")[0].cast("decimal(18,2)").alias("p50_amount"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90_amount"))


def approx_dashboard_summary(t) -> DataFrame:
    """The dashboard KPIs with sketched distinct counts and exact money sums."""
    lg = TOTALS_SKETCH_LG_K
    pay = successful_payments(t.payment)
    existing = t.car_bookings.select(F.col("id").alias("booking_id"))
    paid = pay.join(existing, "booking_id", "left_semi")
    bookings = paid.agg(distinct_estimate(F.col("booking_id"), lg).alias("total_bookings"),
                        sum_money("amount").alias("gross_earnings"))
    roles = t.user_roles.filter(F.col("user_id").isNotNull())
    people = roles.agg(
        distinct_estimate(F.when(F.col("role_id") == 1, F.col("user_id")), lg).alias("total_customers"),
        distinct_estimate(F.when(F.col("role_id") == 2, F.col("user_id")), lg).alias("total_vendors"))
    deleted = deleted_people(t.deleted_accounts).join(
        roles.select("user_id", "role_id"), "user_id", "inner").agg(
        distinct_estimate(F.when(F.col("role_id") == 1, F.col("user_id")), lg).alias("total_deleted_customers"),
        distinct_estimate(F.when(F.col("role_id") == 2, F.col("user_id")), lg).alias("total_deleted_vendors"))
    pending = created_payments(t.payment).agg(sum_money("amount").alias("pending_amount"))
    row = side_by_side(bookings, people, deleted, pending)
    return row.select("total_bookings", "total_customers", "total_vendors", "total_deleted_customers",
                      "total_deleted_vendors", "gross_earnings", "pending_amount")
