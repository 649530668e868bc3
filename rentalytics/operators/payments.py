"""Payment filters and the payment-booking join that every revenue figure starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_live, within_days, word_is
from ..settings import CUSTOMER_ROLE, VENDOR_ROLE


def dedupe_payments(payment: DataFrame) -> DataFrame:
    """One row per payment id.

    Rows that share an id are exact copies in the landed extract, so keeping any one
    of them is exact. Aggregating on the id alone (not on every column) keeps the
    shuffle key small; the partial aggregate drops copies before the shuffle.
    """
    return payment.dropDuplicates(["id"])


def _succeeded():
    return (F.col("row_status") == 0) & F.col("status").isNotNull() & word_is("status", "SUCCESS")


def successful_payments(payment: DataFrame) -> DataFrame:
    """Live payments whose status is SUCCESS, ignoring case and trailing spaces.

    A NULL row_status is not live. Each payment id appears once.
    """
    return dedupe_payments(payment.filter(_succeeded()))


def created_payments(payment: DataFrame) -> DataFrame:
    """Live payments still in CREATED status (started but not paid)."""
    kept = payment.filter(is_live("row_status") & word_is("status", "CREATED"))
    return dedupe_payments(kept)


def in_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose timestamp falls on whole days from start to end inclusive."""
    return df.filter(within_days(column, start, end))


def payments_in_date_range(payment: DataFrame, start, end) -> DataFrame:
    """Payments created on whole days from start to end inclusive, any status."""
    return dedupe_payments(payment.filter(within_days("created_on", start, end)))


def paid_bookings(payment: DataFrame, car_bookings: DataFrame) -> DataFrame:
    """Successful payments joined to their booking, one row per payment.

    Payments whose booking does not exist drop out; the booking's status is not tested.
    """
    pay = successful_payments(payment).filter(F.col("booking_id").isNotNull())
    bookings = car_bookings.select(
        F.col("id").alias("b_id"), "user_id", "price",
        F.col("status").alias("booking_status"), F.col("created_on").alias("booking_created_on"),
    )
    return pay.join(bookings, pay.booking_id == bookings.b_id, "inner").select(
        F.col("id").alias("payment_id"), "booking_id", "vendor_id", "amount",
        F.col("created_on").alias("payment_created_on"), "user_id", "price", "booking_status",
        "booking_created_on",
    )


def successful_booking_payments(payment: DataFrame, car_bookings: DataFrame) -> DataFrame:
    """Successful payments of existing bookings, each once.

    Columns: id, booking_id, amount, paid_on (of the payment), user_id, price, created_on (of the
    booking). Payments meet their bookings first: a report over a date range filters the bookings,
    and only payments of those are then freed of repeated rows.
    """
    paid = payment.filter(_succeeded() & F.col("booking_id").isNotNull()).select(
        "id", "booking_id", "amount", F.col("created_on").alias("paid_on"))
    bookings = car_bookings.select(F.col("id").alias("booking_id"), "user_id", "price", "created_on")
    return paid.join(bookings, "booking_id", "inner").dropDuplicates(["id", "booking_id", "user_id", "price", "created_on"])


def booking_payments(payment: DataFrame, car_bookings: DataFrame) -> DataFrame:
    """Per existing booking with at least one successful payment: its payment total.

    Columns: booking_id, user_id, price, created_on (of the booking), revenue.
    Removing repeats and summing both group by columns that include the join key, so they
    need no further shuffle.
    """
    once = successful_booking_payments(payment, car_bookings)
    return once.groupBy("booking_id", "user_id", "price", "created_on").agg(F.sum("amount").alias("revenue"))


def primary_role(user_roles: DataFrame) -> DataFrame:
    """Each person's primary role: 1 (customer) if they hold it at all, else 2 (vendor).

    Any row_status counts; other role ids are ignored; the person need not exist.
    """
    return (
        user_roles.filter(F.col("role_id").isin(CUSTOMER_ROLE, VENDOR_ROLE)
                          & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("role_id").alias("role_id"))
    )
