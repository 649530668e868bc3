import tempfile

from rentalytics.__main__ import main, report_names, typed_params
from rentalytics.plans import reports


def test_cli_lists_and_runs_a_report(spark, sf0001):
    assert "day_wise_analytics" in report_names() and "tables" not in report_names()
    out = tempfile.mkdtemp(prefix="rentalytics-cli-") + "/totals"
    assert main(["day_wise_totals", sf0001, out, "--param", "start=2025-01-01", "--param", "end=2025-01-31"]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row["total_bookings"] > 0


def test_cli_numbers_take_the_type_of_their_default():
    assert typed_params(reports.recent_transactions, ["n=5"]) == {"n": 5}
    assert typed_params(reports.filter_payouts, ["vendor=a=b", "start="]) == {"vendor": "a=b", "start": ""}
