"""Vendor subscriptions: billable rows, the subscription list and its display classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import display_name, is_live, js_trim, sum_money
from .combine import left_lookup


def billable_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Live subscriptions whose status is NULL or, lower-cased, not exactly 'pending'.

    Failed, cancelled, blank and inactive rows count; a NULL row_status is not live.
    """
    status = F.col("status")
    return subscriptions.filter(is_live("row_status")
                                & (status.isNull() | (F.lower(status) != "pending")))


def subscription_list(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Billable subscriptions with the vendor's display name, newest first."""
    subs = billable_subscriptions(subscriptions)
    vendors = users.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name_raw"))
    joined = left_lookup(subs, vendors, "vendor_id", ["id"])
    return joined.select(
        "id", "vendor_id",
        display_name("vendor_name_raw", "vendor_id", "Vendor", "Unknown vendor").alias("vendor_name"),
        F.coalesce("status", F.lit("Unknown")).alias("status"),
        F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("amount"),
        "start_date", "end_date", "created_on",
    ).orderBy(F.col("created_on").desc_nulls_last(), F.col("id").desc())


def status_label(status) -> F.Column:
    t = js_trim(status)
    return F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(t)


def status_class(label) -> F.Column:
    """Display class by keyword, first hit wins: success, pending, danger, else neutral."""
    s = F.lower(label)
    return (
        F.when(s.contains("active") | s.contains("success"), "success")
        .when(s.contains("pending") | s.contains("created"), "pending")
        .when(s.contains("expired") | s.contains("cancel") | s.contains("fail"), "danger")
        .otherwise("neutral")
    )


def subscription_status_class(subscription_rows: DataFrame) -> DataFrame:
    """Display label and class of each subscription's status; needs id and status only."""
    label = status_label(F.col("status"))
    return subscription_rows.select("id", label.alias("status_label"),
                                    status_class(label).alias("status_class"))


def subscription_kpis(subscription_rows: DataFrame) -> DataFrame:
    """Rows, rows whose status mentions 'active' (INACTIVE included), and total amount.

    Billable subscriptions give the same row as the list made of them, without its lookup and order.
    """
    return subscription_rows.agg(
        F.count("*").cast("bigint").alias("total_subscriptions"),
        F.count_if(F.lower("status").contains("active")).cast("bigint").alias("active_subscriptions"),
        sum_money("amount").alias("total_amount"),
    )
