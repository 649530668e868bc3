"""Audits across tables: gateway orders against payments, and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY_OUT, sum_money
from ..sources.gateway import gateway_attempts
from .payments import dedupe_payments, successful_payments
from .payouts import attempt_amount


def gateway_order_reconciliation(payment: DataFrame, gateway_responses: DataFrame) -> DataFrame:
    """Orders whose successful payments differ between platform and gateway, in count or amount.

    Each side is summed per order before the two meet, so an order with very many payments
    or attempts is one row in the join. gap is positive where the gateway holds more.
    """
    recorded = (successful_payments(payment).filter(F.col("gateway_order_id").isNotNull())
                .groupBy(F.col("gateway_order_id").alias("order_id"))
                .agg(F.count("*").alias("platform_payments"), sum_money("amount").alias("platform_amount")))
    amount = attempt_amount(F.col("amount_kind"), F.col("amount_text"))
    taken = (gateway_attempts(gateway_responses, with_kind=True).withColumn("amount", amount)
             .filter(F.col("payment_status") == "SUCCESS").groupBy("order_id")
             .agg(F.count("*").alias("gateway_payments"), sum_money("amount").alias("gateway_amount")))
    figures = recorded.join(taken, "order_id", "full").select("order_id", *[
        F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
        for c, kind in (("platform_payments", "bigint"), ("platform_amount", MONEY_OUT),
                        ("gateway_payments", "bigint"), ("gateway_amount", MONEY_OUT))])
    finding = (F.when(F.col("platform_payments") == 0, "not_recorded")
               .when(F.col("gateway_payments") == 0, "not_at_gateway").otherwise("differs"))
    return figures.filter((F.col("platform_payments") != F.col("gateway_payments"))
                          | (F.col("platform_amount") != F.col("gateway_amount"))).select(
        "*", (F.col("gateway_amount") - F.col("platform_amount")).cast(MONEY_OUT).alias("gap"),
        finding.alias("finding"))


# Which column refers to which: (table, column) -> (table, column).
REFERENCES = {
    ("user_roles", "user_id"): ("users", "id"),
    ("deleted_accounts", "user_id"): ("users", "id"),
    ("car_bookings", "user_id"): ("users", "id"),
    ("payment", "vendor_id"): ("users", "id"),
    ("payment", "booking_id"): ("car_bookings", "id"),
    ("payment", "gateway_order_id"): ("gateway_responses", "order_id"),
    ("payment_tracker", "payto"): ("users", "id"),
    ("payment_tracker", "car_booking_id"): ("car_bookings", "id"),
    ("payment_tracker", "payment_id"): ("payment", "id"),
    ("subscriptions", "vendor_id"): ("users", "id"),
    ("vendor_cars", "vendor_id"): ("users", "id"),
    ("vendor_cars", "car_brand_id"): ("car_brands", "id"),
    ("vendor_cars", "car_model_id"): ("car_models", "id"),
    ("vendor_car_listings", "vendor_car_id"): ("vendor_cars", "id"),
    ("pause_listings", "vendor_car_id"): ("vendor_cars", "id"),
    ("pause_listings", "listing_id"): ("vendor_car_listings", "id"),
}


def _referring(t, table: str) -> DataFrame:
    return dedupe_payments(t.payment) if table == "payment" else t.get(table)


def dangling_rows(t) -> dict[str, DataFrame]:
    """For each reference ('table.column'), the whole rows whose value its target does not hold."""
    found = {}
    for (table, column), (target, key) in REFERENCES.items():
        known = t.get(target).select(F.col(key).alias(column))
        rows = _referring(t, table).filter(F.col(column).isNotNull())
        found[f"{table}.{column}"] = rows.join(known, column, "left_anti")
    return found


def dangling_reference_audit(t, dangling: dict[str, DataFrame]) -> DataFrame:
    """One row per reference: rows, rows without a value, dangling rows and their distinct values.

    ``dangling`` holds the frames of ``dangling_rows``, best read back from where they were written.
    """
    totals = []
    for table in dict.fromkeys(table for table, _ in REFERENCES):
        columns = [c for owner, c in REFERENCES if owner == table]
        row = _referring(t, table).agg(F.count("*").alias("row_count"),
                                       *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
        pairs = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("reference"), F.col(f"null_{c}").alias("null_rows"))
                          for c in columns])
        totals.append(row.select("row_count", F.inline(pairs)))
    values = [rows.select(F.lit(name).alias("reference"), F.col(f"`{name.split('.')[1]}`").cast("string").alias("value"))
              for name, rows in dangling.items()]
    counts = reduce(DataFrame.unionByName, values).groupBy("reference").agg(
        F.count("*").alias("dangling_rows"), F.count_distinct("value").alias("dangling_ids"))
    return reduce(DataFrame.unionByName, totals).join(counts, "reference", "left").select(
        "reference", "row_count", "null_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("dangling_rows", "dangling_ids")])


def _fingerprints(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Two 64-bit hashes of each row's values, and of which of them are NULL (hashing skips NULLs)."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return rows.select("id", F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values)).alias(name))


def changed_rows(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two extracts of a table, matched by ``id``.

    Ids and fingerprints of both extracts are compared first, so that whole rows move only where they
    differ. ``changed_columns`` is in alphabetical order, and empty unless the row is in both.
    """
    columns = sorted(c for c in older.columns if c != "id")
    both = _fingerprints(older, columns, "old").join(_fingerprints(newer, columns, "new"), "id", "full")
    differing = both.filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = differing.select("id", change.alias("change"))
    before, after = (rows.select("id", F.struct(*columns).alias(name)) for rows, name in ((older, "before"), (newer, "after")))
    rows = differing.join(before, "id", "left").join(after, "id", "left")
    names = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), c) for c in columns]))
    return rows.select(F.col("id").alias("row_id"), "change",
                       F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def snapshot_difference(older, newer, names) -> DataFrame:
    """``changed_rows`` of several tables of two extracts, with the table's name."""
    parts = [changed_rows(older.get(n), newer.get(n)).select(F.lit(n).alias("table_name"), "*") for n in names]
    return reduce(DataFrame.unionByName, parts)
