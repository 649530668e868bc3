"""Vendor payout ledger and everything computed from it.

The ledger lists every successful payment with its vendor, customer, booking, the
current payout record and the amount the payment gateway reports for it. Settlement
figures, filters, KPIs, payout proposals and reconciliation reports are all plain
column arithmetic or aggregates over the ledger.

"Profit" here is the gateway amount minus the amount paid out, recomputed from the
current gateway figure; the profit stored on the payout record is a different number
(see ``accounts.payout_balance``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import DECIMAL_TEXT, MONEY_OUT, as_date, display_name, js_trim, sum_money
from ..settings import (ADVANCE_RATE, DELIVERY_NOT_SET, DELIVERY_TYPES, PLATFORM_FEE,
                        REMAINING_RATE)
from ..sources.gateway import reply_attempts
from .accounts import latest_tracker
from .combine import if_few, left_lookup
from .payments import dedupe_payments, successful_payments



def fee() -> F.Column:
    """The platform fee as a decimal literal."""
    return F.lit(PLATFORM_FEE).cast(T.DecimalType(5, 2))

REMAINING_OUT = T.DecimalType(38, 3)


def delivery_label(code) -> F.Column:
    expr = None
    for k, name in DELIVERY_TYPES.items():
        expr = (F.when(code == k, name) if expr is None else expr.when(code == k, name))
    return expr.otherwise(DELIVERY_NOT_SET)


def attempt_amount(kind, text) -> F.Column:
    """Amount of a chosen attempt, as a browser would coerce it, to cents half up.

    A number or numeric text gives its value; JSON null or blank text gives 0; an
    absent amount, other text, booleans, arrays and objects give NULL.
    """
    t = js_trim(text)
    value = t.try_cast(T.DecimalType(38, 2))
    return (F.when(kind == "null", F.lit(0).cast(MONEY_OUT))
            .when((kind == "text") & (t == ""), F.lit(0).cast(MONEY_OUT))
            .when((kind == "text") & t.rlike(DECIMAL_TEXT), value.cast(MONEY_OUT)))


def with_attempt_amounts(replies: DataFrame) -> DataFrame:
    """``reply_attempts`` with only what a choice among the attempts needs: ids, success and amount.

    Each attempt's text is read as an amount once, before replies are moved to their payments.
    """
    def needed(a):
        return F.struct(a["cf_payment_id"].alias("cf_payment_id"), a["nested_payment_id"].alias("nested_payment_id"),
                        F.coalesce(a["payment_status"] == "SUCCESS", F.lit(False)).alias("succeeded"),
                        attempt_amount(a["amount_kind"], a["amount_text"]).alias("amount"))

    return replies.select("order_id", F.transform("attempts", needed).alias("attempts"))


def chosen_attempt_amount(attempts, gateway_payment_id) -> F.Column:
    """Amount of the attempt chosen for a payment among its order's attempts.

    In array order: the first attempt whose top-level or nested payment id equals the
    payment's non-empty gateway_payment_id; else the first with status exactly
    'SUCCESS'; else the first. Its amount is taken as it is, with no second choice.
    The choice is the minimum of (tier, position) over the array, evaluated once per row.
    """
    gid = gateway_payment_id

    def ranked(a, i):
        match = gid.isNotNull() & (gid != "") & ((a["cf_payment_id"] == gid) | (a["nested_payment_id"] == gid))
        tier = F.when(F.coalesce(match, F.lit(False)), 0).when(a["succeeded"], 1).otherwise(2)
        return F.struct(tier.alias("tier"), i.alias("position"), a["amount"].alias("amount"))

    return F.array_min(F.transform(attempts, ranked))["amount"]


def with_gateway_amount(payments_df: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``gateway_payment_amount`` to rows carrying payment_id, gateway_order_id and
    gateway_payment_id, by a one-to-one lookup of their order's reply."""
    joined = left_lookup(payments_df, with_attempt_amounts(replies).withColumnRenamed("order_id", "gateway_order_id"),
                         "gateway_order_id", ["payment_id"])
    return joined.withColumn("gateway_payment_amount",
                             chosen_attempt_amount(F.col("attempts"), F.col("gateway_payment_id"))).drop("attempts")


def gateway_amounts(payment: DataFrame, gateway_responses: DataFrame,
                    replies: DataFrame | None = None) -> DataFrame:
    """The gateway amount of every payment (any status; copies once), NULL without one."""
    replies = replies if replies is not None else reply_attempts(gateway_responses)
    pays = dedupe_payments(payment).select(F.col("id").alias("payment_id"), "gateway_order_id",
                                           "gateway_payment_id")
    return with_gateway_amount(pays, replies).select("payment_id", "gateway_payment_amount")


def payout_base(t, columns: list[str] | None = None, replies: DataFrame | None = None,
                order: list[F.Column] | None = None) -> DataFrame:
    """Successful payments with vendor, booking, customer and current payout record.

    Every lookup is a left join to a frame with one row per key, so there is exactly
    one row per payment. Names fall back to 'Vendor #id' / 'Customer #id', then to
    'Unknown vendor' / 'Unknown customer'.

    ``columns`` names the columns wanted (default: all). Lookups that serve none of them
    are left out; Spark itself would run them, as it can't know that their keys are unique.
    With ``replies`` (``reply_attempts``) the rows also have their ``gateway_payment_amount``.

    Each lookup moves all columns found so far, so bookings, which bring the most, come last, with their customers.
    With ``order``, by columns of payments, rows are sorted. A sort moves all rows once more and first takes a sample
    of them, so it comes before labels and amounts that follow from other columns.
    """
    total = F.coalesce(F.col("price"), F.lit(0)).cast(MONEY_OUT)
    own = {c: F.col(c) for c in ("payment_id", "booking_id", "vendor_id", "gateway_order_id", "gateway_payment_id",
                                 "payment_created_on", "amount")}
    own["platform_charges"] = fee().cast(MONEY_OUT)
    of_vendor = {"vendor_name": display_name("v_name", "vendor_id", "Vendor", "Unknown vendor"),
                 "vendor_phone_number": F.col("vendor_phone_number")}
    of_customer = {"customer_name": display_name("c_name", "user_id", "Customer", "Unknown customer"),
                   "customer_phone_number": F.col("customer_phone_number")}
    of_booking = {
        "user_id": F.col("user_id"),
        "total_amount": total,
        "booking_status": F.coalesce(F.col("b_status"), F.lit("Unknown")),
        "delivery_type": delivery_label(F.col("b_delivery")),
        "booking_start_date": F.col("booking_start_date"),
        "booking_end_date": F.col("booking_end_date"),
        "remaining_amount": (total * F.lit(REMAINING_RATE)).cast(REMAINING_OUT),
    }
    tracked = {"payment_tracker_id": "id", "payment_payto": "payto", "paid_amount": "amount_paid",
               "stored_profit": "profit", "payment_notes": "notes"}
    of_tracker = {name: F.col(name) for name in tracked}
    every = own | of_vendor | of_customer | of_booking | of_tracker
    wanted = set(every if columns is None else columns)
    if replies is not None:
        every["gateway_payment_amount"] = F.col("gateway_payment_amount")
        wanted.add("gateway_payment_amount")

    joined = successful_payments(t.payment).select(
        F.col("id").alias("payment_id"), "booking_id", "vendor_id", "amount", "gateway_order_id",
        "gateway_payment_id", F.col("created_on").alias("payment_created_on"))
    people = t.users.select("id", "name", "phone_number")
    if wanted & of_tracker.keys():  # payments are still dealt by their id here
        found = {name: c for name, c in tracked.items() if name in wanted}
        trackers = latest_tracker(t.payment_tracker, [*found.values()]).select(
            "payment_id", *[F.col(c).alias(name) for name, c in found.items()])
        joined = joined.join(trackers, "payment_id", "left")
    if replies is not None:
        joined = with_gateway_amount(joined, replies)
    if wanted & of_vendor.keys():
        vendors = people.select(F.col("id").alias("vendor_id"), F.col("name").alias("v_name"),
                                F.col("phone_number").alias("vendor_phone_number"))
        joined = left_lookup(joined, vendors, "vendor_id", ["payment_id"])
    if wanted & (of_booking.keys() | of_customer.keys()):
        bookings = t.car_bookings.select(
            F.col("id").alias("booking_id"), "user_id", "price", F.col("status").alias("b_status"),
            F.col("delivery_type").alias("b_delivery"), F.col("start_date_time").alias("booking_start_date"),
            F.col("end_date_time").alias("booking_end_date"))
        if wanted & of_customer.keys():
            customers = people.select(F.col("id").alias("user_id"), F.col("name").alias("c_name"),
                                      F.col("phone_number").alias("customer_phone_number"))
            bookings = left_lookup(bookings, customers, "user_id", ["booking_id"])
        joined = left_lookup(joined, bookings, "booking_id", ["payment_id"])
    if order is not None:
        joined = joined.orderBy(*order)
    return joined.select(*[value.alias(name) for name, value in every.items() if name in wanted])


PAYOUT_BASE_COLUMNS = [
    "payment_id", "booking_id", "vendor_id", "user_id", "gateway_order_id", "gateway_payment_id",
    "vendor_name", "customer_name", "amount", "total_amount", "booking_status", "delivery_type",
    "platform_charges", "remaining_amount", "payment_tracker_id", "paid_amount", "stored_profit",
]

LEDGER_COLUMNS = [
    "payment_id", "booking_id", "vendor_id", "user_id", "gateway_payment_amount", "vendor_name",
    "vendor_phone_number", "customer_name", "customer_phone_number", "amount", "total_amount",
    "booking_status", "delivery_type", "booking_start_date", "booking_end_date", "platform_charges",
    "remaining_amount", "payment_tracker_id", "payment_payto", "paid_amount", "profit",
    "payment_notes",
]


def payout_ledger(t, newest_first: bool = False, replies: DataFrame | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """The vendor payout ledger: payout base plus the gateway amount and recomputed profit.

    ``replies`` may pass parsed gateway replies (``reply_attempts``) shared with other
    parts of the same job, so that replies are parsed once. ``columns`` limits the ledger
    to some of its columns and the work to the lookups that those need. ``newest_first``
    sorts by the payments' creation time, then id, both descending.
    """
    cols = [c for c in LEDGER_COLUMNS if columns is None or c in columns]
    order = [F.col("payment_created_on").desc_nulls_last(), F.col("payment_id").desc()] if newest_first else None
    g, paid = F.col("gateway_payment_amount"), F.col("paid_amount")
    computed = {
        "gateway_payment_amount": g.cast(MONEY_OUT),
        "amount": F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY_OUT),
        "paid_amount": paid.cast(MONEY_OUT),
        "profit": (g - paid).cast(MONEY_OUT),
    }
    needed = {"payment_id", *cols} - {"profit", "gateway_payment_amount"}
    if "profit" in cols:
        needed.add("paid_amount")
    if "profit" in cols or "gateway_payment_amount" in cols:
        replies = replies if replies is not None else reply_attempts(t.gateway_responses)
        rows = payout_base(t, [*needed], replies, order)
    else:
        rows = payout_base(t, [*needed], order=order)
    return rows.select(*[computed.get(c, F.col(c)).alias(c) for c in cols])


TRACKED = {"payment_tracker_id": "id", "payment_payto": "payto", "paid_amount": "amount_paid", "payment_notes": "notes"}


def unlisted_payments(payment: DataFrame, ledger: DataFrame) -> DataFrame:
    """Successful payments that a stored ledger lacks."""
    return successful_payments(payment).join(ledger.select(F.col("payment_id").alias("id")), "id", "left_anti")


def affected_rows(t, ledger: DataFrame) -> DataFrame:
    """Rows of a stored ledger that payments or payout records no longer bear out, by ``payment_id``.

    ``gone`` tells whether the payment is no longer successful; else the columns ``now_...`` have the current payout record.
    Only the few columns that are compared are moved.
    """
    stored = ledger.select("payment_id", *TRACKED)
    live = successful_payments(t.payment).select(F.col("id").alias("payment_id"), F.lit(True).alias("live"))
    paid = latest_tracker(t.payment_tracker).select(
        "payment_id", *[F.col(c).cast(ledger.schema[name].dataType).alias(f"now_{name}") for name, c in TRACKED.items()])
    rows = stored.join(live, "payment_id", "left").join(paid, "payment_id", "left")
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"now_{name}")) for name in TRACKED])
    gone = F.col("live").isNull()
    return rows.filter(gone | ~same).select("payment_id", gone.alias("gone"), *[f"now_{name}" for name in TRACKED])


def refreshed_ledger(t, ledger: DataFrame, unlisted: DataFrame, affected: DataFrame) -> DataFrame:
    """A stored ledger brought up to date with new payments and payout records, and each row's ``change``.

    Stored rows are kept with what they say of bookings, people and the gateway ('same'); only in ``affected`` ones
    (``affected_rows``) the payout record is replaced, with the profit that follows ('changed'),
    or the row goes as its payment is no longer successful. Only ``unlisted`` payments (``unlisted_payments``)
    are looked up anew ('new'), with just their own orders' gateway replies and bookings. Equal to
    a full rebuild as long as bookings, people, replies and stored payments' own values stay as they are.
    """
    listed = ledger.select(*LEDGER_COLUMNS).filter(F.col("payment_id").isNotNull())
    rows = listed.join(if_few(affected)(affected), "payment_id", "left").filter(~F.coalesce("gone", F.lit(False)))
    now = {c: F.when(F.col("gone").isNotNull(), F.col(f"now_{c}")).otherwise(F.col(c)) for c in TRACKED}
    now["profit"] = (F.col("gateway_payment_amount") - now["paid_amount"]).cast(MONEY_OUT)
    changed = F.col("gone").isNotNull() | ~F.col("profit").eqNullSafe(now["profit"])
    kept = rows.select(*[now.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS], F.when(changed, "changed").otherwise("same").alias("change"))
    orders = unlisted.select(F.col("gateway_order_id").alias("order_id"))
    booked = unlisted.select(F.col("booking_id").alias("id"))
    added = payout_ledger(t.replace(payment=unlisted, gateway_responses=t.gateway_responses.join(orders, "order_id", "left_semi"),
                                    car_bookings=t.car_bookings.join(booked, "id", "left_semi")))
    return kept.unionByName(added.withColumn("change", F.lit("new")))


def open_payments(ledger: DataFrame, as_of) -> DataFrame:
    """Ledger payments without a payout record: what is payable for each, and why it is held back.

    ``held`` is NULL for payments that can be paid out: those to a vendor, of a trip that wasn't cancelled and ended before
    ``as_of``, with something left after the platform's fee. Else it names the first condition that fails: no_vendor,
    cancelled, not_finished, nothing_payable, or too_large where payout records can't hold the amount.
    """
    payable = (F.col("gateway_payment_amount") - fee()).cast(MONEY_OUT)
    finished = F.coalesce(F.to_date("booking_end_date") < F.lit(as_date(as_of)), F.lit(False))
    held = (F.when(F.col("vendor_id").isNull(), "no_vendor").when(F.lower("booking_status").contains("cancel"), "cancelled")
            .when(~finished, "not_finished").when(~F.coalesce(payable > 0, F.lit(False)), "nothing_payable")
            .when(F.col("gateway_payment_amount").try_cast("decimal(18,2)").isNull(), "too_large"))
    return ledger.filter(F.col("payment_tracker_id").isNull()).select(
        "payment_id", "booking_id", "vendor_id", "vendor_name", "gateway_payment_amount", payable.alias("payable"), held.alias("held"))


def settlement_summary(payments: DataFrame) -> DataFrame:
    """Per vendor of ``open_payments``: payments paid with their sum, and payments held; NULL vendors are one row."""
    paid = F.col("held").isNull()
    return payments.groupBy("vendor_id").agg(
        F.count_if(paid).alias("paid_payments"), sum_money(F.when(paid, F.col("payable"))).alias("paid_amount"),
        F.count_if(~paid).alias("held_payments"))


def settlement_amounts(ledger: DataFrame) -> DataFrame:
    """Per payment: trip total with fee, what the customer paid the vendor, what the
    platform owes the vendor, paid status, and profit (NULL without a payout record)."""
    g = F.col("gateway_payment_amount")
    overall = F.col("total_amount") + fee()
    tracked = F.col("payment_tracker_id").isNotNull()
    return ledger.select(
        "payment_id",
        overall.cast(MONEY_OUT).alias("overall_total"),
        (overall - g).cast(MONEY_OUT).alias("customer_paid_vendor"),
        (g - fee()).cast(MONEY_OUT).alias("platform_payable"),
        F.when(tracked, "Paid").otherwise("Unpaid").alias("payment_status"),
        F.when(tracked, F.col("profit")).cast(MONEY_OUT).alias("profit"),
    )


def advance_reconciliation(ledger: DataFrame) -> DataFrame:
    """Expected advance (30% of price plus fee) and its signed gaps to the gateway amount
    and to the stored payment amount; positive means the gateway received less."""
    g = F.col("gateway_payment_amount")
    advance = F.col("total_amount") * F.lit(ADVANCE_RATE) + fee()
    return ledger.select(
        "payment_id",
        advance.cast(REMAINING_OUT).alias("calculated_advance"),
        (advance - g).cast(REMAINING_OUT).alias("calculated_gap"),
        (F.col("amount") - g).cast(MONEY_OUT).alias("stored_gap"),
    )


def payout_filter(vendor: str | None = None, start=None, end=None, paid: str | None = None,
                  booking_status: str | None = None, delivery: str | None = None) -> F.Column:
    """AND of the operator's optional ledger filters; an unset filter passes every row."""
    cond = F.lit(True)
    term = (vendor or "").strip().lower()
    if term:
        cond = cond & F.lower(F.col("vendor_name")).contains(F.lit(term))
    trip_day = F.to_date("booking_start_date")
    if start:
        cond = cond & F.coalesce(trip_day >= F.lit(as_date(start)), F.lit(False))
    if end:
        cond = cond & F.coalesce(trip_day <= F.lit(as_date(end)), F.lit(False))
    if paid == "Done":
        cond = cond & F.col("payment_tracker_id").isNotNull()
    elif paid == "Pending":
        cond = cond & F.col("payment_tracker_id").isNull()
    if booking_status:
        cond = cond & (F.col("booking_status") == booking_status)
    if delivery:
        cond = cond & (F.col("delivery_type") == delivery)
    return cond


FILTERED_COLUMNS = ["payment_id", "vendor_name", "booking_start_date", "booking_status",
                    "delivery_type", "payment_tracker_id", "amount", "gateway_payment_amount",
                    "paid_amount", "profit"]


def filter_payouts(ledger: DataFrame, **filters) -> DataFrame:
    """Ledger rows passing the optional filters (see ``payout_filter``)."""
    return ledger.filter(payout_filter(**filters))


def _kpi_aggregates():
    tracked = F.col("payment_tracker_id").isNotNull()
    payable = F.col("gateway_payment_amount") - fee()
    total_amount = sum_money("amount")
    total_paid = sum_money(F.when(tracked, F.col("paid_amount")))
    return [
        F.count("*").cast("bigint").alias("row_count"),
        total_amount.alias("total_amount"),
        sum_money(F.when(~tracked, payable)).alias("total_remaining"),
        total_paid.alias("total_paid"),
        (total_amount - total_paid).cast(MONEY_OUT).alias("overall_in_account"),
        sum_money(F.when(tracked, F.col("profit"))).alias("total_profit"),
    ]


def payout_kpis(filtered_ledger: DataFrame) -> DataFrame:
    """One row: count, amounts, open platform payable, paid out, money held, profit."""
    return filtered_ledger.agg(*_kpi_aggregates())


def vendor_payout_summary(ledger: DataFrame) -> DataFrame:
    """The payout KPIs per vendor; NULL vendor_id forms its own row.

    Grouping by vendor aggregates map-side first, so a vendor holding a large share of
    payments costs one partial row per task.
    """
    return ledger.groupBy("vendor_id").agg(*_kpi_aggregates())


def payout_proposals(ledger: DataFrame) -> DataFrame:
    """Default payout form values: amount to pay and payee target per payment."""
    payable = F.col("gateway_payment_amount") - fee()
    cancelled = F.coalesce(F.lower("booking_status").contains("cancel"), F.lit(False))
    payto = F.col("payment_payto")
    target = (F.when(~cancelled, "vendor").when(payto.isNull(), "none")
              .when(payto == F.col("user_id"), "user").otherwise("vendor"))
    return ledger.select(
        "payment_id",
        F.coalesce(F.col("paid_amount"), payable).cast(MONEY_OUT).alias("proposed_amount"),
        target.alias("proposed_target"),
        F.coalesce(F.col("payment_notes"), F.lit("")).alias("proposed_notes"),
    )


def gateway_mismatch_report(ledger: DataFrame) -> DataFrame:
    """Successful payments whose gateway amount is missing or differs from the stored one."""
    g = F.col("gateway_payment_amount")
    reason = (F.when(g.isNull(), "no_gateway_amount")
              .when(g != F.col("amount"), "amount_differs"))
    return ledger.select(
        "payment_id", "vendor_id", "vendor_name", "amount", "gateway_payment_amount",
        (F.col("amount") - g).cast(MONEY_OUT).alias("stored_gap"), reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())
