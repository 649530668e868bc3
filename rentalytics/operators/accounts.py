"""Cash position of the platform: payout balance, subscription income and the cash ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY_OUT, is_live, sum_money, word_is
from ..settings import DEFAULT_RECENT_ENTRIES
from .combine import side_by_side
from .payments import successful_payments
from .subscriptions import billable_subscriptions

TRACKER_COLUMNS = ["id", "payment_id", "car_booking_id", "payto", "amount_paid", "profit", "notes"]


def latest_tracker(payment_tracker: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current payout record of each payment: its tracker row with the highest id.

    A max over a struct led by the id is a plain aggregate, so each task keeps only its
    best row per payment before the shuffle, however many revisions a payment has.
    ``columns`` names those wanted beside payment_id (default: all). Columns after the last of them
    can't change it, so they are neither read nor moved.
    """
    ranked = [c for c in TRACKER_COLUMNS if c != "payment_id"]
    if columns is not None:
        ranked = ranked[:max(ranked.index(c) for c in ["id", *columns]) + 1]
    best = (
        payment_tracker.filter(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("t"))
    )
    # The id that rows are grouped by, not a copy in the struct: a join by it then needs no other shuffle.
    return best.select(*[F.col(c if c == "payment_id" else f"t.{c}").alias(c) for c in TRACKER_COLUMNS
                         if c == "payment_id" or c in (columns or ranked)])


def payout_balance(payment: DataFrame, payment_tracker: DataFrame) -> DataFrame:
    """Stored profit over settled successful payments, and unsettled payment amounts."""
    pay = successful_payments(payment).select(F.col("id").alias("payment_id"), "amount")
    trk = latest_tracker(payment_tracker).select(
        "payment_id", F.col("id").alias("tracker_id"), "profit")
    joined = pay.join(trk, "payment_id", "left")
    tracked = F.col("tracker_id").isNotNull()
    return joined.agg(
        sum_money(F.when(tracked, F.col("profit"))).alias("total_profit"),
        sum_money(F.when(~tracked, F.col("amount"))).alias("total_remaining"),
    )


def subscription_revenue(subscriptions: DataFrame) -> DataFrame:
    """Sum of amounts of live, non-pending subscriptions."""
    return billable_subscriptions(subscriptions).agg(
        sum_money("amount").alias("total_subscription_amount"))


def ledger_totals(account_transactions: DataFrame) -> DataFrame:
    """Money added and expenses over live ledger entries."""
    live = account_transactions.filter(is_live("row_status"))
    return live.agg(
        sum_money(F.when(word_is("transaction_type", "MONEY_ADDED"), F.col("amount"))).alias("money_added"),
        sum_money(F.when(word_is("transaction_type", "EXPENSE"), F.col("amount"))).alias("expense"),
    )


def account_summary(t) -> DataFrame:
    """One row of the platform's cash position."""
    row = side_by_side(payout_balance(t.payment, t.payment_tracker),
                       subscription_revenue(t.subscriptions),
                       ledger_totals(t.account_transactions))
    total = (F.col("total_profit") + F.col("total_remaining") + F.col("total_subscription_amount")
             + F.col("money_added"))
    return row.select(
        "total_profit", "total_remaining", "total_subscription_amount", "money_added",
        total.cast(MONEY_OUT).alias("total"), "expense",
        (total - F.col("expense")).cast(MONEY_OUT).alias("overall_total"),
    )


def recent_transactions(account_transactions: DataFrame, n: int = DEFAULT_RECENT_ENTRIES) -> DataFrame:
    """The newest n live ledger entries: by value date, then id, both descending."""
    live = account_transactions.filter(is_live("row_status"))
    return live.orderBy(F.col("transaction_date").desc_nulls_last(), F.col("id").desc()).limit(n).select(
        "id", "transaction_type", "amount", "notes", "transaction_date", "created_on")


def cash_book(account_transactions: DataFrame) -> DataFrame:
    """Every live ledger entry of the two cash types in date order, with the balance after it.

    Rows are dealt over ranges of (date, id); each range's total opens the balance of the next, so
    no task has to see the whole ledger. The ranges are checkpointed, as a second sampling could cut
    them elsewhere: the session needs a checkpoint folder. Entries without a date come first.
    """
    added, spent = (word_is("transaction_type", w) for w in ("MONEY_ADDED", "EXPENSE"))
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY_OUT)
    nothing = F.lit(0).cast(MONEY_OUT)
    entries = account_transactions.filter(is_live("row_status") & (added | spent)).select(
        "id", "transaction_date", "notes", F.when(added, amount).otherwise(nothing).alias("money_in"),
        F.when(spent, amount).otherwise(nothing).alias("money_out"))
    order = [F.col("transaction_date").asc_nulls_first(), F.col("id")]
    ranged = entries.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    change = F.col("money_in") - F.col("money_out")
    totals = ranged.groupBy("range").agg(F.sum(change).alias("total"))
    # One row for each range: their number is that of the shuffle partitions.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("opening"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    book = ranged.withColumn("moved", F.sum(change).over(within)).join(F.broadcast(opening), "range")
    return book.orderBy(*order).select("id", "transaction_date", "notes", "money_in", "money_out",
                                       (F.col("opening") + F.col("moved")).cast(MONEY_OUT).alias("balance"))
