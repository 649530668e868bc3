"""Keeping stored results current, comparing extracts, and reruns that must not disturb readers."""

import datetime as dt
import json
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import audits, daily, payouts
from rentalytics.operators.accounts import latest_tracker
from rentalytics.operators.combine import if_few
from rentalytics.plans import jobs, reports
from rentalytics.session import work_root
from rentalytics.sources import sinks
from rentalytics.sources.gateway import parse_reply
from rentalytics.sources.tables import Tables, empty_table
from rentalytics.streaming import changes as change_stream

from helpers import diff, same_bag, spark_rows

NOW = ("2025-06-30", "2025-06-30 12:00:00")


def scratch():
    return tempfile.mkdtemp(prefix="rentalytics-upkeep-")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_ledger_equals_a_rebuild(spark, folder, request):
    base, root = request.getfixturevalue(folder), scratch()
    t = Tables(spark, base)
    # Made up for the test: an older state that lacks a third of the payments, and a newer one with other payout records.
    older = t.payment.filter("id % 3 != 0")
    stored = payouts.payout_ledger(t.replace(payment=older))
    sinks.publish(spark, root, {"payout_ledger": stored}, key="payout_ledger")
    before = {r.payment_id: r for r in stored.collect()}
    trackers = t.payment_tracker.filter("payment_id % 5 != 0").withColumn("amount_paid", F.when(F.col("id") % 4 == 0, F.col("amount_paid") + 1).otherwise(F.col("amount_paid")))
    newer = t.replace(payment=t.payment.filter("id % 7 != 0"), payment_tracker=trackers)
    got, want = jobs.refresh_payout_ledger(newer, root), payouts.payout_ledger(newer)
    assert got.columns == [*payouts.LEDGER_COLUMNS, "change"]
    assert same_bag(spark_rows(got.drop("change")), spark_rows(want)), diff(spark_rows(got.drop("change")), spark_rows(want))
    for row in got.collect():
        was = before.get(row.payment_id)
        assert row.change == ("new" if was is None else "same" if tuple(was) == tuple(row)[:-1] else "changed")
    again = jobs.refresh_payout_ledger(newer, root)
    assert same_bag(spark_rows(again.drop("change")), spark_rows(want))
    assert {r.change for r in again.select("change").distinct().collect()} <= {"same"}


def test_refresh_moves_only_affected_rows(spark, sf001, monkeypatch):
    """Made up for the test: one payout record has changed, one payment has failed."""
    t = Tables(spark, sf001)
    work_root(spark)
    stored = payouts.payout_ledger(t).checkpoint()
    changed, failed = [r.payment_id for r in stored.filter("payment_tracker_id is not null").orderBy("payment_id").limit(2).collect()]
    trackers = t.payment_tracker.withColumn("notes", F.when(F.col("payment_id") == changed, "new note").otherwise(F.col("notes")))
    newer = t.replace(payment=t.payment.filter(F.col("id") != failed), payment_tracker=trackers)
    affected = payouts.affected_rows(newer, stored).checkpoint()
    assert {(r.payment_id, r.gone) for r in affected.collect()} == {(changed, False), (failed, True)}
    want = spark_rows(payouts.payout_ledger(newer))
    for most in (2, 1):  # sent to every task, or joined by a shuffle
        monkeypatch.setattr(payouts, "if_few", lambda rows, most=most: if_few(rows, most))
        got = payouts.refreshed_ledger(newer, stored, payouts.unlisted_payments(newer.payment, stored), affected)
        assert same_bag(spark_rows(got.drop("change")), want)
        assert [r.payment_id for r in got.filter("change != 'same'").collect()] == [changed]


def test_payout_records_are_shuffled_once(spark):
    conf, key = spark.conf, "spark.sql.autoBroadcastJoinThreshold"
    before = conf.get(key)
    conf.set(key, "-1")
    try:
        rows = spark.range(9).withColumnRenamed("id", "payment_id").join(latest_tracker(empty_table(spark, "payment_tracker").union(
            spark.sql("select 1L id, 1L payment_id, 1L car_booking_id, 1L payto, 1 amount_paid, 1 profit, 'a' notes"))), "payment_id")
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    finally:
        conf.set(key, before)


def test_ledger_refresh_report_equals_a_rebuild(spark, sf0001):
    got = reports.payout_ledger_refresh(spark, sf0001)
    t = Tables(spark, sf0001)
    want = payouts.payout_ledger(t.replace(payment_tracker=reports.upsert_payouts(spark, sf0001)))
    assert same_bag(spark_rows(got.drop("change")), spark_rows(want))
    assert {r.change for r in got.select("change").distinct().collect()} == {"new", "changed", "same"}


def test_changed_rows_name_their_columns(spark):
    older = spark.createDataFrame([(1, "a", None, 1), (2, "b", "x", 2), (3, None, "x", 3), (4, "d", "d", 4)], "id long, name string, note string, n int")
    newer = spark.createDataFrame([(4, "d", "d", 4), (3, "x", None, 3), (2, "b ", "x", 5), (5, None, None, None)], "id long, name string, note string, n int")
    got = {tuple(r)[:2]: r.changed_columns for r in audits.changed_rows(older, newer).collect()}
    assert got == {(1, "removed"): [], (2, "changed"): ["n", "name"], (3, "changed"): ["name", "note"], (5, "added"): []}
    swapped = {tuple(r)[:2]: r.changed_columns for r in audits.changed_rows(newer, older).collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert swapped == {(i, other[change]): columns for (i, change), columns in got.items()}
    assert audits.changed_rows(older, older.repartition(3)).count() == 0


def test_audit_trail_of_the_queue_equals_plain_comparison(spark, sf0001):
    got = {(r.table_name, r.row_id): (r.change, r.changed_columns) for r in reports.snapshot_difference(spark, sf0001).collect()}
    older = Tables(spark, sf0001)
    newer, want = jobs.apply_all_requests(older, scratch(), *NOW), {}
    for name in change_stream.STATE_TABLES:
        a, b = ({r.id: r.asDict() for r in t.get(name).collect()} for t in (older, newer))
        for i in a.keys() | b.keys():
            if a.get(i) != b.get(i):
                both = i in a and i in b
                want[name, i] = ("changed" if both else "added" if i in b else "removed", sorted(c for c in a[i] if a[i][c] != b[i][c]) if both else [])
    assert got == want and len(want) > 5


def test_unusual_days_equal_plain_medians(spark, sf001):
    t = Tables(spark, sf001)
    rows = {r.day: r for r in daily.unusual_days(t.payment, t.car_bookings, "2024-01-01", "2025-12-31").collect()}
    assert len(rows) == 731 and any(r.unusual for r in rows.values())
    for day, row in rows.items():
        earlier = [rows[day - dt.timedelta(days=7 * k)].total_revenue for k in range(1, 9) if day - dt.timedelta(days=7 * k) in rows]
        if len(earlier) < 8:
            assert (row.usual_revenue, row.spread, row.unusual) == (None, None, False)
            continue
        usual = statistics.median(earlier)
        spread = statistics.median(abs(x - usual) for x in earlier)
        assert (row.usual_revenue, row.spread, row.unusual) == (usual, spread, abs(row.total_revenue - usual) > 5 * spread)


def test_committed_batch_is_never_written_again(spark, sf0001):
    root = scratch()
    first = spark_rows(jobs.end_of_day_close(spark, sf0001, root, *NOW))
    files = {p: os.path.getmtime(os.path.join(p, f)) for p, _, names in os.walk(root) for f in names}
    assert spark_rows(jobs.end_of_day_close(spark, sf0001, root, *NOW)) == first
    assert files == {p: os.path.getmtime(os.path.join(p, f)) for p, _, names in os.walk(root) for f in names}
    decided = change_stream.read_decisions(spark, root)
    assert {r.accepted for r in decided.select("accepted").distinct().collect()} == {True, False}


def test_stopped_sales_report_leaves_the_earlier_one(spark, sf0001, monkeypatch):
    root, now = scratch(), "2025-06-30 19:00:00"
    first = spark_rows(jobs.run_sales_report(spark, sf0001, root, now))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "touch", stop)  # after the data is written, before it is committed
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_sales_report(spark, sf0001, root, now)
    assert spark_rows(jobs.read_sales_report(spark, root, "2025-07-01")) == first


def test_month_written_before_its_end_is_written_again(spark, sf0001):
    root = scratch()
    jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-02-28")
    marks = [f"{root}/month=2025-0{m}/_SUCCESS" for m in (1, 2)]
    day = dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc).timestamp()
    for mark in marks:  # January had ended on that day, February had not
        os.utime(mark, (day, day))
    jobs.day_wise_backfill(spark, sf0001, root, "2025-01-01", "2025-02-28")
    assert [os.path.getmtime(mark) == day for mark in marks] == [True, False]


def test_nested_amounts_keep_their_spelling():
    """The replies are made up for the test."""
    body = '[{"payment_amount": [1.50, "1.50", null]}, {"payment_amount": {"a": 1, "b": {"c": 2e3}}}, {"payment_amount": 1.50}, {"payment_amount": true}]'
    assert [a["amount_text"] for a in parse_reply(body)] == ['[1.50,"1.50",null]', '{"a":1,"b":{"c":2e3}}', "1.50", "true"]


def test_statement_reads_replies_once(spark, sf0001):
    plan = reports.payment_statement(spark, sf0001)._jdf.queryExecution().toString()
    assert plan.count("MapInArrow") == 0  # details and total both read the written lines


def test_statement_is_stored_once_before_its_texts_are_made(spark, sf0001, monkeypatch):
    frames, kind = [], type(spark.range(0))
    store = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda rows: frames.append((rows, store(rows))) or frames[-1][1])
    lines = reports.payment_statement_export(spark, sf0001)
    assert sum(stored.count() for _, stored in frames) == lines.count()
    assert "date_format(" not in frames[0][0]._jdf.queryExecution().optimizedPlan().toString()
