"""Audits, the cash book and day close on small made-up rows, and the order of ordered reports."""

from decimal import Decimal

from rentalytics.functions.frames import literal_frame
from rentalytics.operators import accounts, audits
from rentalytics.plans import jobs, reports
from rentalytics.schemas import SCHEMAS
from rentalytics.session import job_folder, work_root
from rentalytics.sources import landing, sinks
from rentalytics.sources.tables import Tables


def frame(spark, table, *rows):
    """Rows of a table from dicts; columns that are not given are NULL."""
    names = [f.name for f in SCHEMAS[table].fields]
    return literal_frame(spark, [tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def paid(ident, order, amount):
    return {"id": ident, "gateway_order_id": order, "amount": Decimal(amount), "status": "success ", "row_status": 0}


def test_orders_that_differ_between_platform_and_gateway(spark):
    payment = frame(spark, "payment", paid(1, "same", "10.00"), paid(1, "same", "10.00"), paid(2, "missing", "5.00"),
                    paid(3, "more", "7.00"), {"id": 4, "gateway_order_id": "unrecorded", "status": "FAILED", "row_status": 0})
    attempt = '{"payment_status": "SUCCESS", "payment_amount": "%s"}'
    replies = frame(spark, "gateway_responses", *[
        {"order_id": order, "http_status": 200, "body": f"[{','.join(attempt % a for a in amounts)}]"}
        for order, amounts in (("same", ["10"]), ("more", ["7.00", "1.5"]), ("unrecorded", ["3"]), ("empty", []))])
    got = {r["order_id"]: (r["gap"], r["finding"]) for r in audits.gateway_order_reconciliation(payment, replies).collect()}
    assert got == {"missing": (Decimal("-5.00"), "not_at_gateway"), "more": (Decimal("1.50"), "differs"),
                   "unrecorded": (Decimal("3.00"), "not_recorded")}


def test_cash_book_rows_come_in_order_and_empty_ledgers_give_none(spark, odd):
    rows = reports.cash_book(spark, odd).collect()
    keys = [(r["transaction_date"] is not None, r["transaction_date"], r["id"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], str(k[1]), k[2]))
    assert rows[-1]["balance"] == sum(r["money_in"] - r["money_out"] for r in rows)
    work_root(spark)
    assert accounts.cash_book(frame(spark, "account_transactions")).collect() == []


def test_day_close_without_requests_changes_nothing(spark, sf0001):
    root = job_folder(spark, "quiet_day", fresh=True)
    for table in SCHEMAS:
        source = Tables(spark, sf0001).get(table)
        (source.limit(0) if table == "change_requests" else source).write.parquet(f"{root}/in/{table}.parquet")
    before, after = jobs.end_of_day_close(spark, f"{root}/in", f"{root}/out", "2025-06-30", "2025-06-30 12:00").collect()
    assert (before["stage"], after["stage"]) == ("before", "after")
    assert before[1:] == after[1:]


def test_csv_keeps_texts_that_read_like_the_mark_for_null(spark):
    texts = ["\\N", "\\\\N", "\\\\\\N", None, "", "N", "a\\N", "\\"]
    path = f"{job_folder(spark, 'csv_marks', fresh=True)}/csv"
    rows = literal_frame(spark, list(enumerate(texts)), "id int, notes string")
    sinks.write_csv(rows, path)
    assert sorted(tuple(r) for r in sinks.read_form(spark, path, "csv", rows.schema).collect()) == list(enumerate(texts))


def test_parquet_columns_stored_as_text_are_cast_or_quarantined(spark):
    root = job_folder(spark, "text_columns", fresh=True)
    spark.sql("SELECT id, 'x' AS name, 7L AS phone_number, timestamp_ntz'2025-01-01' AS created_on, status AS row_status "
              "FROM VALUES ('1', '0'), ('two', '0'), ('3', 'no') v(id, status)").write.parquet(f"{root}/users.parquet")
    _, loaded, quarantined = landing.land_table(spark, root, "users")
    assert [(r["id"], r["phone_number"], r["row_status"]) for r in loaded.collect()] == [(1, "7", 0)]
    assert {(r["id"], r["reason"]) for r in quarantined.collect()} == {("two", "bad_id"), ("3", "bad_row_status")}


def test_ordered_reports_come_in_order(spark, sf0001):
    newest = [(r["transaction_date"] is not None, str(r["transaction_date"]), r["id"])
              for r in reports.recent_transactions(spark, sf0001).collect()]
    assert newest == sorted(newest, reverse=True)
    names = {r["id"]: r["name"] for r in Tables(spark, sf0001).users.collect()}
    listed = [tuple((v is not None, v) for v in (names[r["vendor_id"]], r["vendor_id"], r["vehicle_number"], r["car_id"]))
              for r in reports.vendor_listings(spark, sf0001).collect()]
    assert listed == sorted(listed, key=lambda row: [(there, v if there else 0) for there, v in row])
