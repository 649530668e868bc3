"""Exportable statements and the publish-ready form of the payout ledger.

Statements end with a total line that exists even when there are no detail lines, so
totals are a global aggregate (one row always) appended to the details.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (MONEY_OUT, display_timestamp, indian_rupees, js_trim, label_with_phone,
                                 sum_money, ts_lit)
from ..functions.frames import literal_frame
from ..session import work_root
from ..settings import FIXED_BOOKING_STATUSES
from .payouts import fee, payout_filter

EPOCH = _dt.datetime(1970, 1, 1)

STATEMENT_AMOUNTS = ["overall_total", "advance_amount_paid", "customer_paid_vendor",
                     "advance_amount_in_db", "platform_payable", "amount_paid", "profit"]


def _stored(rows: DataFrame) -> DataFrame:
    """Rows written in their order to the shared checkpoint folder: they are read for the total and for themselves."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def _in_trip_order(ledger: DataFrame, *columns) -> DataFrame:
    """Some columns of the ledger, sorted by trip start then payment id, and stored.

    A statement's texts and differences take more room than the columns that they come from, so they are made afterwards.
    """
    return _stored(ledger.select(*columns).orderBy(F.coalesce(F.col("booking_start_date"), ts_lit(EPOCH)), "payment_id"))


def _details_then_total(details: DataFrame, total: DataFrame) -> DataFrame:
    """Sorted detail lines, followed by the total line.

    A union keeps its inputs' partitions in order, so the details stay sorted and the total line comes last.
    """
    return details.unionByName(_stored(total))


def payment_statement(filtered_ledger: DataFrame) -> DataFrame:
    """Settlement statement: one line per payment in trip order, then a total line.

    Detail lines are ordered by trip start (a missing start sorts as 1970-01-01) and
    payment id; the total line sums each amount over the details, NULL as 0.
    """
    g = F.col("gateway_payment_amount")
    tracked = F.col("tracked")
    overall = F.col("total_amount") + fee()
    rows = _in_trip_order(
        filtered_ledger, "payment_id", "booking_id", "booking_start_date", "booking_end_date", "vendor_name", "customer_name",
        "total_amount", "gateway_payment_amount", "amount", "paid_amount", F.col("payment_tracker_id").isNotNull().alias("tracked"))
    details = rows.select(
        "payment_id", "booking_id",
        display_timestamp("booking_start_date").alias("from_date"),
        display_timestamp("booking_end_date").alias("to_date"),
        "vendor_name", "customer_name",
        F.when(tracked, "Paid").otherwise("Unpaid").alias("payment_status"),
        overall.cast(MONEY_OUT).alias("overall_total"),
        g.cast(MONEY_OUT).alias("advance_amount_paid"),
        (overall - g).cast(MONEY_OUT).alias("customer_paid_vendor"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY_OUT).alias("advance_amount_in_db"),
        (g - fee()).cast(MONEY_OUT).alias("platform_payable"),
        F.when(tracked, F.col("paid_amount")).cast(MONEY_OUT).alias("amount_paid"),
        F.when(tracked, g - F.col("paid_amount")).cast(MONEY_OUT).alias("profit"),
        F.lit(False).alias("is_total"),
    )
    total = details.agg(*[sum_money(c).alias(c) for c in STATEMENT_AMOUNTS]).select(
        F.lit(None).cast("bigint").alias("payment_id"), F.lit(None).cast("bigint").alias("booking_id"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("from_date", "to_date", "vendor_name", "customer_name", "payment_status")],
        *STATEMENT_AMOUNTS, F.lit(True).alias("is_total"))
    return _details_then_total(details, total)


def vendor_trip_statement(ledger: DataFrame, vendor: str | None = None, referral: str = "",
                          start=None, end=None, vendor_name_col=None) -> DataFrame:
    """Trips of one vendor with duration, customer, price and cash, then a total line.

    The vendor is matched on the trimmed, lower-cased name (or given as a column, e.g.
    from a lookup). Price and cash are both what the customer paid the vendor.
    """
    wanted = (vendor_name_col if vendor_name_col is not None
              else F.lit((vendor or "").strip().lower()))
    rows = ledger.filter((F.lower(js_trim(F.col("vendor_name"))) == wanted)
                         & payout_filter(start=start, end=end))
    s, e = F.col("booking_start_date"), F.col("booking_end_date")
    # Whole hundredths of an hour, rounded half up once, from whole microseconds.
    micros = F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", s, e))
    hundredths = F.floor((micros + 18_000_000) / F.lit(36_000_000).cast("decimal(20,0)"))
    duration = F.when(s.isNotNull() & e.isNotNull(), (hundredths.cast("decimal(20,0)") / 100).cast(MONEY_OUT))
    cash = (F.col("total_amount") + fee() - F.col("gateway_payment_amount")).cast(MONEY_OUT)
    rows = _in_trip_order(rows, "payment_id", "booking_start_date", "booking_end_date", "customer_name", "booking_status",
                          "total_amount", "gateway_payment_amount")
    details = rows.select(
        "payment_id",
        display_timestamp("booking_start_date").alias("from_date"),
        display_timestamp("booking_end_date").alias("to_date"),
        duration.alias("duration_hours"), "customer_name", cash.alias("total_price"),
        F.lit(referral).alias("referral"), F.col("booking_status").alias("trip_status"),
        cash.alias("total_cash"), F.lit("").alias("remark"), F.lit(False).alias("is_total"),
    )
    total = details.agg(sum_money("total_price").alias("total_price"),
                        sum_money("total_cash").alias("total_cash")).select(
        F.lit(None).cast("bigint").alias("payment_id"),
        F.lit(None).cast("string").alias("from_date"), F.lit(None).cast("string").alias("to_date"),
        F.lit(None).cast(MONEY_OUT).alias("duration_hours"),
        F.lit(None).cast("string").alias("customer_name"), "total_price",
        F.lit(None).cast("string").alias("referral"), F.lit(None).cast("string").alias("trip_status"),
        "total_cash", F.lit(None).cast("string").alias("remark"), F.lit(True).alias("is_total"))
    return _details_then_total(details, total)


def formatted_payout_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with rupee texts, trip period text and name-with-phone labels."""
    return ledger.select(
        "payment_id",
        indian_rupees("amount").alias("amount_text"),
        indian_rupees("total_amount").alias("total_amount_text"),
        indian_rupees("gateway_payment_amount").alias("gateway_amount_text"),
        indian_rupees("paid_amount").alias("paid_amount_text"),
        indian_rupees("profit").alias("profit_text"),
        F.concat(display_timestamp("booking_start_date"), F.lit(" - "),
                 display_timestamp("booking_end_date")).alias("trip_period"),
        label_with_phone("vendor_name", "vendor_phone_number").alias("vendor_label"),
        label_with_phone("customer_name", "customer_phone_number").alias("customer_label"),
    )


def booking_status_domain(ledger: DataFrame) -> DataFrame:
    """Booking statuses offered as filter choices: the ledger's non-empty ones plus the
    fixed five, compared exactly (case and spaces matter)."""
    spark = ledger.sparkSession
    fixed = literal_frame(spark, [(s,) for s in FIXED_BOOKING_STATUSES], "booking_status string")
    seen = ledger.select("booking_status").filter(F.col("booking_status") != "")
    return seen.unionByName(fixed).distinct()
