"""Jobs that write or stream: restarts, resumes, round trips, quarantine and fallbacks."""

import csv
import datetime as dt
import gzip
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentalytics.operators import daily, payments, payouts
from rentalytics.plans import jobs
from rentalytics.schemas import SCHEMAS
from rentalytics.sources import landing, sinks
from rentalytics.sources.tables import Tables
from rentalytics.streaming import changes as change_stream
from rentalytics.streaming import payments as payment_stream

from helpers import same_bag, spark_rows


def scratch():
    return tempfile.mkdtemp(prefix="rentalytics-test-")


def test_payment_ingest_survives_restarts(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "payment.parquet"))
    n = table.num_rows
    source, out = scratch(), scratch()
    # Three arriving files; the third repeats rows of the first and carries old rows late.
    parts = [table.slice(0, n // 2), table.slice(n // 2), table.slice(0, n // 4)]
    pq.write_table(parts[0], os.path.join(source, "part-0.parquet"))
    q = payment_stream.ingest_payments(spark, source, f"{out}/t", f"{out}/ck")
    q.awaitTermination()
    first = payment_stream.read_ingested(spark, f"{out}/t").count()
    pq.write_table(parts[1], os.path.join(source, "part-1.parquet"))
    pq.write_table(parts[2], os.path.join(source, "part-2.parquet"))
    q = payment_stream.ingest_payments(spark, source, f"{out}/t", f"{out}/ck",                                        max_files_per_trigger=1)
    q.awaitTermination()
    got = payment_stream.read_ingested(spark, f"{out}/t")
    distinct_ids = len(set(table.column("id").to_pylist()))
    assert first == len(set(parts[0].column("id").to_pylist()))
    assert got.count() == distinct_ids == got.select("id").distinct().count()
    want = Tables(spark, sf0001).payment.dropDuplicates(["id"])
    assert same_bag(spark_rows(got), spark_rows(want))


def test_streaming_day_wise_equals_batch(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "payment.parquet"))
    n = table.num_rows
    source, root = scratch(), scratch()
    for i, part in enumerate([table.slice(n // 2), table.slice(0, n // 2), table.slice(0, n // 3)]):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
    q = payment_stream.streaming_day_wise_analytics(spark, sf0001, source, root, "2024-01-01", "2026-06-30",
                                                    max_files_per_trigger=1)
    q.awaitTermination()
    got = payment_stream.read_day_wise(spark, sf0001, root, "2024-01-01", "2026-06-30")
    want = daily.day_wise_analytics(Tables(spark, sf0001), "2024-01-01", "2026-06-30")
    assert same_bag(spark_rows(got), spark_rows(want))


def test_day_wise_backfill_resumes(spark, sf0001):
    root = scratch()
    jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-01-31")
    jan_files = sorted(os.listdir(f"{root}/month=2025-01"))
    # A month left half-written by a stopped run: data but no success marker.
    os.makedirs(f"{root}/month=2025-02")
    pq.write_table(pa.table({"date": [dt.date(2025, 2, 1)]}), f"{root}/month=2025-02/part-junk.parquet")
    got = jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-03-31")
    want = daily.day_wise_analytics(Tables(spark, sf0001), "2025-01-01", "2025-03-31")
    assert same_bag(spark_rows(got), spark_rows(want)) and got.count() == 90
    assert sorted(os.listdir(f"{root}/month=2025-01")) == jan_files
    again = jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-03-31")
    assert same_bag(spark_rows(again), spark_rows(want))
    refreshed = jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-03-31", refresh=True)
    assert same_bag(spark_rows(refreshed), spark_rows(want))


def test_published_ledger_reads_back_in_every_form(spark, sf0001):
    root = scratch()
    back = jobs.publish_payout_ledger(spark, sf0001, root, "2025-06-30")
    ledger = payouts.payout_ledger(Tables(spark, sf0001))
    assert same_bag(spark_rows(back), spark_rows(ledger))
    for form in ("csv", "json"):
        other = jobs.read_payout_ledger_day(spark, root, "2025-06-30", back.schema, form)
        assert same_bag(spark_rows(other), spark_rows(ledger)), form
    first = sinks.committed_version(spark, root, "day=2025-06-30")
    jobs.publish_payout_ledger(spark, sf0001, root, "2025-06-30")
    assert sinks.committed_version(spark, root, "day=2025-06-30") > first


def test_published_text_forms_are_compressed_and_in_order(spark, sf0001):
    root = scratch()
    jobs.publish_payout_ledger(spark, sf0001, root, "2025-06-30")
    paid = payments.successful_payments(Tables(spark, sf0001).payment)
    want = [r.id for r in paid.orderBy(F.col("created_on").desc_nulls_last(), F.col("id").desc()).collect()]
    folder = f"{root}/day=2025-06-30/{sinks.committed_version(spark, root, 'day=2025-06-30')}"
    found = {}
    for form in ("csv", "json"):
        found[form] = []
        for name in sorted(n for n in os.listdir(f"{folder}/{form}") if n.startswith("part-")):
            with gzip.open(f"{folder}/{form}/{name}", "rt", newline="") as file:
                rows = csv.DictReader(file) if form == "csv" else map(json.loads, file)
                found[form] += [int(r["payment_id"]) for r in rows]
    assert found == {"csv": want, "json": want}


def test_published_ledger_is_sorted_before_labels_are_made(spark, sf0001, monkeypatch):
    plans, write = [], sinks.write_forms
    monkeypatch.setattr(sinks, "write_forms", lambda rows, folder: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, folder)))
    jobs.publish_payout_ledger(spark, sf0001, scratch(), "2025-06-30")
    after, before = plans[0].split("rangepartitioning(")
    assert "Home Delivery" in after and "Home Delivery" not in before


def test_sales_report_rerun_replaces_day(spark, sf0001):
    root = scratch()
    a = [r.asDict() for r in jobs.run_sales_report(spark, sf0001, root, "2025-06-30 19:00:00").collect()]
    b = [r.asDict() for r in jobs.run_sales_report(spark, sf0001, root, "2025-06-30 19:00:00").collect()]
    assert a == b and len(a) == 2
    assert sorted(os.listdir(root)) == ["_commits", "report_day=2025-07-01"]
    assert len(sinks.list_names(spark, f"{root}/_commits/report_day=2025-07-01")) == 2
    assert jobs.due_report_day("2025-07-01 04:00:00") is None
    assert jobs.due_report_day("2025-07-01 05:00:00") == dt.date(2025, 7, 1)


def test_landing_quarantines_bad_values(spark):
    src, root = scratch(), scratch()
    # Made-up extract rows for the test: a good row twice, a bad id, a missing id, a bad time.
    with open(os.path.join(src, "users.csv"), "w") as f:
        f.write("id,name,phone_number,created_on,row_status\n")
        f.write("1,Asha,555,2025-01-01 10:00:00,0\n1,Asha,555,2025-01-01 10:00:00,0\n")
        f.write("x,Bad,1,2025-01-01 10:00:00,0\n,NoKey,1,2025-01-01 10:00:00,0\n2,T,1,not a time,0\n")
    raw, loaded, quarantined = landing.land_table(spark, src, "users", "csv")
    assert raw.count() == 5 and loaded.count() == 1
    assert sorted(r["reason"] for r in quarantined.collect()) == ["bad_created_on", "bad_id", "no_key"]


def test_landing_counts_add_up(spark, sf0001):
    stats = {r["table_name"]: r for r in landing.load_tables(spark, sf0001, scratch(),
                                                             names=["payment", "user_roles"]).collect()}
    pay = pq.read_table(os.path.join(sf0001, "payment.parquet"))
    assert stats["payment"]["rows_read"] == pay.num_rows
    assert stats["payment"]["rows_loaded"] == len(set(pay.column("id").to_pylist()))
    roles = pq.read_table(os.path.join(sf0001, "user_roles.parquet"))
    assert stats["user_roles"]["rows_loaded"] == roles.num_rows


def test_pauses_from_a_pause_table(spark):
    # Pause, car, vendor and role rows made up for the test.
    pauses = spark.createDataFrame(
        [(1, 10, 100, dt.datetime(2025, 7, 20), dt.datetime(2025, 7, 25), 0),
         (2, 10, 101, dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 15, 9), None),
         (3, 10, 100, dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 14), 0),
         (4, 11, None, dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 1), 1)], SCHEMAS["pause_listings"])
    cars = spark.createDataFrame([(10, 1, None, None, "KA01", 1, None, 0), (11, 1, None, None, "", 1, None, 0)],
                                 SCHEMAS["vendor_cars"])
    from rentalytics.operators import fleet

    got = {}
    for r in fleet.active_pauses(cars, pauses, "2025-07-15").collect():
        got.setdefault(r["vendor_car_id"], []).append((r["pause_id"], r["pause_count"]))
    assert {k: sorted(v, key=str) for k, v in got.items()} == {10: [(1, 2), (2, 2)], 11: [(None, 0)]}
    users = spark.createDataFrame([(1, "V", None, None, 0)], SCHEMAS["users"])
    roles = spark.createDataFrame([(1, 2, 0)], SCHEMAS["user_roles"])
    rows = fleet.pause_details(fleet.vendor_fleet(users, roles, cars), pauses, "2025-07-15").collect()
    assert sorted((r["pause_id"], r["car_label"], r["car_pause_count"]) for r in rows) == [(1, "KA01", 2), (2, "KA01", 2)]


def test_change_stream_orders_appends_and_deletes_within_a_batch(spark, sf0001):
    # Requests made up for the test: an append, a delete of its new id before and after it.
    ledger = Tables(spark, sf0001).account_transactions
    top = ledger.agg({"id": "max"}).collect()[0][0]
    src, root = scratch(), scratch()
    rows = [(10, "delete_transaction", None, str(top + 20)), (20, "new_transaction", "EXPENSE", None),
            (30, "delete_transaction", None, str(top + 20)), (40, "bogus", None, None)]
    cols = [f.name for f in SCHEMAS["change_requests"].fields]
    data = []
    for seq, kind, ttype, target in rows:
        r = dict.fromkeys(cols)
        r.update(seq=seq, kind=kind, received_on=dt.datetime(2025, 6, 1), target_id=target, transaction_type=ttype,
                 amount="10" if kind == "new_transaction" else None)
        data.append(r)
    pq.write_table(pa.Table.from_pylist(data, schema=pa.schema(
        [(c, pa.int64() if c == "seq" else pa.timestamp("us") if c == "received_on" else pa.string()) for c in cols])),
        os.path.join(src, "change_requests.parquet"))
    q = change_stream.start_change_stream(spark, sf0001, src, root, "2025-06-30", "2025-06-30 12:00:00")
    q.awaitTermination()
    got = {r["seq"]: r["reason"] for r in change_stream.read_decisions(spark, root).collect()}
    assert got == {10: "not_found", 20: None, 30: None, 40: "unknown_kind"}
    state = change_stream.read_state(spark, root, "account_transactions")
    assert state.filter(f"id = {top + 20}").collect()[0]["row_status"] == 1
    assert "__created_seq" not in state.columns


def test_tables_read_from_a_folder_of_part_files(spark, sf0001):
    folder = scratch()
    table = pq.read_table(os.path.join(sf0001, "payment.parquet"))
    os.makedirs(os.path.join(folder, "payment"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "payment", "part-0.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "payment", "part-1.parquet"))
    t = Tables(spark, folder)
    assert t.has("payment") and not t.has("users")
    assert t.payment.count() == table.num_rows


def test_landing_from_json_lines(spark):
    src = scratch()
    # Made-up ledger rows for the test: good, repeated, a bad amount and a missing id.
    lines = [
        '{"id": "1", "transaction_type": "EXPENSE", "amount": "10.50", "row_status": "0"}',
        '{"id": "1", "transaction_type": "EXPENSE", "amount": "10.50", "row_status": "0"}',
        '{"id": "2", "transaction_type": "EXPENSE", "amount": "ten", "row_status": "0"}',
        '{"transaction_type": "MONEY_ADDED", "amount": "5", "row_status": "0"}',
    ]
    with open(os.path.join(src, "account_transactions.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    raw, loaded, quarantined = landing.land_table(spark, src, "account_transactions", "json")
    assert raw.count() == 4
    assert [(r["id"], str(r["amount"])) for r in loaded.collect()] == [(1, "10.50")]
    assert sorted(r["reason"] for r in quarantined.collect()) == ["bad_amount", "no_key"]


@pytest.mark.parametrize("layout", ["payment.parquet", "payment.parquet/part-0.parquet", "payment/part-0.parquet"])
def test_payment_stream_reads_every_table_layout(spark, sf0001, layout):
    source, out = scratch(), scratch()
    table = pq.read_table(os.path.join(sf0001, "payment.parquet"))
    os.makedirs(os.path.dirname(os.path.join(source, layout)), exist_ok=True)
    pq.write_table(table, os.path.join(source, layout))
    payment_stream.ingest_payments(spark, source, f"{out}/t", f"{out}/ck").awaitTermination()
    assert payment_stream.read_ingested(spark, f"{out}/t").count() == len(set(table["id"].to_pylist()))


def test_streamed_payments_wait_for_their_bookings(spark, sf0001):
    """The first batch has no successful payment, the second one comes before half of the bookings."""
    import pyarrow.compute as pc

    base, source, root = scratch(), scratch(), scratch()
    for name in ("users", "user_roles", "deleted_accounts"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(base, f"{name}.parquet"))
    bookings = pq.read_table(os.path.join(sf0001, "car_bookings.parquet"))
    payments = pq.read_table(os.path.join(sf0001, "payment.parquet"))
    os.makedirs(f"{base}/car_bookings.parquet")
    pq.write_table(bookings.slice(0, bookings.num_rows // 2), f"{base}/car_bookings.parquet/part-0.parquet")
    failed = payments.filter(pc.equal(payments["status"], "FAILED"))
    for part, rows in enumerate((failed, payments)):
        pq.write_table(rows, os.path.join(source, f"part-{part}.parquet"))
        payment_stream.streaming_day_wise_analytics(spark, base, source, root, "2024-01-01", "2026-06-30").awaitTermination()
    pq.write_table(bookings.slice(bookings.num_rows // 2), f"{base}/car_bookings.parquet/part-1.parquet")
    want = spark_rows(daily.day_wise_analytics(Tables(spark, sf0001), "2024-01-01", "2026-06-30"))
    assert same_bag(spark_rows(payment_stream.read_day_wise(spark, base, root, "2024-01-01", "2026-06-30")), want)
    pq.write_table(payments.slice(0, 5), os.path.join(source, "part-2.parquet"))
    payment_stream.streaming_day_wise_analytics(spark, base, source, root, "2024-01-01", "2026-06-30").awaitTermination()
    assert same_bag(spark_rows(payment_stream.read_day_wise(spark, base, root, "2024-01-01", "2026-06-30")), want)


def test_backfill_of_part_of_a_month_is_completed_later(spark, sf0001):
    root = scratch()
    assert jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-01-15").count() == 15
    later = jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-01-31")
    assert same_bag(spark_rows(later), spark_rows(daily.day_wise_analytics(Tables(spark, sf0001), "2025-01-01", "2025-01-31")))


def test_session_keeps_configured_shuffle_partitions(spark):
    from rentalytics.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2000")
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "2000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_gateway_reply_with_half_a_surrogate_pair(spark):
    """The reply is made up for the test."""
    from rentalytics.sources.gateway import gateway_attempts

    body = '[{"cf_payment_id": "a\\ud83d", "payment_status": "\\ud83d", "payment_amount": "1\\ude00"}]'
    rows = gateway_attempts(spark.createDataFrame([("o", 200, body)], "order_id string, http_status int, body string")).collect()
    assert [r["cf_payment_id"] for r in rows] == ["a\ufffd"]
