"""Customers over time, their accounts and their trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, sum_money, ts_lit
from .combine import left_lookup
from .payments import booking_payments, successful_payments

LONG_TRIP = 31  # days after which a trip is spread over blocks
LONG_BLOCK = 1024


def customer_retention(payment: DataFrame, car_bookings: DataFrame) -> DataFrame:
    """Monthly cohorts: who books again, how often and for how much, in each month after the first.

    A customer's cohort is the month of their earliest paid booking; only months with at least
    one paid booking have a row. Bookings are first reduced to one row per customer and month, so
    the window that finds the cohort holds a customer's months, however many bookings they made.
    """
    dated = car_bookings.filter(F.col("user_id").isNotNull() & F.col("created_on").isNotNull())
    month = F.trunc("created_on", "month")
    monthly = booking_payments(payment, dated).groupBy("user_id", month.alias("month")).agg(
        F.count("*").alias("bookings"), sum_money("revenue").alias("revenue"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("bookings").alias("bookings"), sum_money("revenue").alias("revenue"))
    first = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_later", first.alias("cohort_customers"), "customers",
                          "bookings", "revenue")


def overlapping_trips(payment: DataFrame, car_bookings: DataFrame) -> DataFrame:
    """Pairs of paid, uncancelled trips of one customer that overlap in time, each pair once.

    Of two overlapping trips one starts within the other. So each trip is spread over the days that it lasts, and
    meets the customer's trips that start on one of them: a customer with very many trips is split by day,
    and trips far apart never meet. Trips longer than a month are spread over blocks of 1,024 days instead, which keeps
    a mistyped year from making a row for each day.
    """
    paid = successful_payments(payment).select(F.col("booking_id").alias("id"))
    start, end = F.col("start_date_time"), F.col("end_date_time")
    kept = F.col("user_id").isNotNull() & (start < end) & ~F.coalesce(F.lower("status").contains("cancel"), F.lit(False))
    trips = car_bookings.filter(kept).join(paid, "id", "left_semi").select("user_id", "id", start.alias("start"), end.alias("end"))
    first, last = F.unix_date(F.to_date("start")), F.unix_date(F.to_date("end"))
    width = F.when(last - first <= LONG_TRIP, 1).otherwise(LONG_BLOCK)
    lasting = trips.select("user_id", F.col("id").alias("earlier_id"), F.col("start").alias("earlier_start"), F.col("end").alias("earlier_end"),
                           width.alias("width"), F.explode(F.sequence(F.floor(first / width), F.floor(last / width))).alias("block"))
    widths = F.explode(F.array(F.lit(1), F.lit(LONG_BLOCK)))
    starting = trips.select("*", widths.alias("width")).withColumn("block", F.floor(F.unix_date(F.to_date("start")) / F.col("width")))
    begins_within = (F.col("start") < F.col("earlier_end")) & (
        F.struct("earlier_start", "earlier_id") < F.struct(F.col("start").alias("earlier_start"), F.col("id").alias("earlier_id")))
    pairs = lasting.join(starting, ["user_id", "width", "block"]).filter(begins_within)
    return pairs.select("user_id", F.least("earlier_id", "id").alias("first_booking_id"), F.greatest("earlier_id", "id").alias("second_booking_id"),
                        F.col("start").alias("overlap_start"), F.least("earlier_end", "end").alias("overlap_end"))


def duplicate_people(users: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """The person behind each account: accounts whose phone numbers end in the same ten digits belong together.

    Numbers with fewer digits match nothing. ``person_id`` is the person's lowest account id. Figures are summed
    up per number and joined back, so a number shared by very many accounts makes no pairs.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    number = F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).otherwise(F.concat(F.lit("account "), F.col("id").cast("string")))
    deleted = deleted_accounts.select(F.col("user_id").alias("id")).distinct().withColumn("deleted", F.lit(1))
    accounts = users.select("id", F.coalesce(number, F.concat(F.lit("account "), F.col("id").cast("string"))).alias("number"))
    people = accounts.join(deleted, "id", "left").groupBy("number").agg(
        F.min("id").alias("person_id"), F.count("*").alias("accounts"), F.count("deleted").alias("deleted"))
    return accounts.join(people, "number").select(F.col("id").alias("user_id"), "person_id", "accounts", "deleted")


# Personal data by table: the column that names the person, and those that say something of them.
PERSONAL = {"users": ("id", ["name", "phone_number"]), "payment_tracker": ("payto", ["notes"]), "vendor_cars": ("vendor_id", ["vehicle_number"])}


def erase_deleted_people(t, before) -> dict[str, DataFrame]:
    """The next users, payment_tracker and vendor_cars without personal data of people deleted before a day.

    Rows and all other columns stay, so reports that only count or add up don't change. Accounts without a deletion
    time are kept as they are.
    """
    gone = t.deleted_accounts.filter(F.col("user_id").isNotNull() & (F.col("deleted_on") < ts_lit(as_date(before)))).select("user_id").distinct()

    def erased(rows: DataFrame, person: str, personal: list[str]) -> DataFrame:
        marked = left_lookup(rows, gone.select(F.col("user_id").alias(person), F.lit(True).alias("erased")), person, ["id"])
        return marked.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns])

    return {name: erased(t.get(name), *columns) for name, columns in PERSONAL.items()}
