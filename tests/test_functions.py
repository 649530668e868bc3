"""Column helpers on small made-up values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rentalytics.functions import columns as C
from rentalytics.functions.frames import literal_frame


def values(spark, expr, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_positive_id(spark):
    got = values(spark, C.whole_positive_id, [" 7 ", "7.0", "1e2", "0x1A", "", "2.5", "-3", "0", None, "\t12\n", "7.0000001"])
    assert got == [7, 7, 100, None, None, None, None, None, None, 12, None]


def test_strict_iso_date(spark):
    got = values(spark, C.strict_iso_date, ["2024-02-29", "2025-02-29", "2024-2-9", " 2024-12-31 ", "31/12/2025", None])
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 12, 31), None, None]


def test_trim_and_length(spark):
    assert values(spark, C.js_trim, ["\t a b \n", " x ", "", None]) == ["a b", "x", "", None]
    assert values(spark, C.utf16_length, ["abc", "a😀", "₹", ""]) == [3, 3, 1, 0]


def test_word_is_ignores_case_and_trailing_spaces_only(spark):
    got = values(spark, lambda c: C.word_is(c, "SUCCESS"), ["success", "SUCCESS  ", " SUCCESS", "SUCCESSFUL", None])
    assert got == [True, True, False, False, None]


def test_within_days_includes_both_ends(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 0, 0),), (dt.datetime(2025, 3, 31, 23, 59, 59),),
                                (dt.datetime(2025, 4, 1, 0, 0),), (dt.datetime(2025, 2, 28, 23, 59),)],
                               "t timestamp_ntz")
    assert df.filter(C.within_days("t", "2025-03-01", "2025-03-31")).count() == 2


def test_display_formats(spark):
    ts = spark.createDataFrame([(dt.datetime(2025, 3, 5, 21, 7),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in ts.select(C.display_timestamp("t")).collect()] == ["05 Mar 2025, 09:07 PM", "Not set"]
    labels = spark.createDataFrame([("A", "555"), ("B", ""), ("C", None)], "n string, p string")
    assert [r[0] for r in labels.select(C.label_with_phone("n", "p")).collect()] == ["A (555)", "B", "C"]
    money = values(spark, C.indian_rupees, [Decimal("100"), Decimal("123456.785"), Decimal("-0.5")], "decimal(18,3)")
    assert money == ["₹100.00", "₹1,23,456.79", "-₹0.50"]


def test_literal_frame(spark):
    df = literal_frame(spark, [("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 2))], "label string, d date")
    assert [tuple(r) for r in df.collect()] == [("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 2))]
    assert literal_frame(spark, [], "label string, d date").count() == 0
