"""Reports on small made-up tables whose results are worked out by hand: null groups, repeated rows and ties."""

import datetime as dt

import pytest

from fundspark.operators import dashboard, quality, reports
from fundspark.sources.feeds import feed_catalog


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def transactions(spark):
    day = dt.date
    rows = [
        ("Kerala", "F", "18-25", "SIP", 100.0, day(2024, 1, 5)),
        ("Kerala", "F", "18-25", "SIP", 100.0, day(2024, 1, 5)),  # repeated
        ("Kerala", "M", "18-25", "Redemption", 50.0, day(2024, 2, 1)),
        ("Goa", "M", None, "Lumpsum", 250.0, None),
        (None, None, None, "Switch", 10.0, day(2024, 2, 29)),
    ]
    return spark.createDataFrame(rows, "state string, gender string, age_group string, transaction_type string, amount_inr double, transaction_date date")


@pytest.fixture(scope="module")
def funds(spark):
    rows = [(1, "One", "Direct", 0.5, "Low"), (2, "Two", "Regular", 1.0, "Low"), (3, "Three", "Direct", 0.5, None), (4, "Four", "Direct", None, "High")]
    return spark.createDataFrame(rows, "amfi_code long, scheme_name string, plan string, expense_ratio_pct double, risk_category string")


@pytest.fixture(scope="module")
def performance(spark):
    rows = [(1, 10.0, 12.0, None, 11.5), (1, 10.0, 12.0, None, 11.5), (2, None, 8.0, 6.0, 8.0), (3, 1.0, None, 2.0, 1.0), (9, 5.0, 9.0, 5.0, 1.0)]
    return spark.createDataFrame(rows, "amfi_code long, return_1yr_pct double, return_3yr_pct double, return_5yr_pct double, benchmark_3yr_pct double")


def test_transaction_reports(transactions):
    assert rows_of(reports.transactions_by_state(transactions)) == sorted(
        [("Kerala", 3, 250.0, 83.33), ("Goa", 1, 250.0, 250.0), (None, 1, 10.0, 10.0)], key=str
    )
    assert rows_of(reports.transactions_by_gender_age(transactions)) == sorted(
        [("F", "18-25", 2, 200.0, 100.0), ("M", "18-25", 1, 50.0, 50.0), ("M", None, 1, 250.0, 250.0), (None, None, 1, 10.0, 10.0)], key=str
    )
    assert rows_of(dashboard.age_group_summary(transactions)) == sorted(
        [("18-25", 3, 250.0 / 3, 250.0, 200.0, 2), (None, 2, 130.0, 260.0, 0.0, 0)], key=str
    )
    assert rows_of(dashboard.monthly_transactions(transactions)) == sorted(
        [("2024-01", 2, 200.0, 200.0, 0.0, 0.0), ("2024-02", 2, 60.0, 0.0, 0.0, 50.0), (None, 1, 250.0, 0.0, 250.0, 0.0)], key=str
    )
    assert rows_of(dashboard.gender_summary(transactions)) == sorted(
        [("F", 2, 200.0, 100.0, 40.0), ("M", 2, 300.0, 150.0, 40.0), (None, 1, 10.0, 10.0, 20.0)], key=str
    )


def test_fund_reports(funds, performance):
    assert [r.amfi_code for r in reports.low_expense_funds(funds).collect()] == [1, 3]
    assert rows_of(reports.benchmark_beaters(performance, funds)) == [(1, "One", 12.0, 11.5, 0.5)] * 2
    assert rows_of(reports.returns_by_risk_category(performance, funds)) == sorted(
        [("Low", 3, 10.0, 10.67, 6.0), (None, 1, 1.0, None, 2.0)], key=str
    )


def test_house_reports(spark):
    early, late = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    aum = spark.createDataFrame(
        [(early, "A", 10.0, 3), (early, "B", 20.0, 4), (late, "B", 25.0, 4), (late, "C", 25.0, None)],
        "date date, fund_house string, aum_crore double, num_schemes long",
    )
    assert rows_of(dashboard.latest_aum_by_house(aum)) == [("B", 25.0, 4), ("C", 25.0, None)]
    assert rows_of(dashboard.aum_trend(aum)) == [(early, 30.0), (late, 50.0)]


def test_catalogue_and_quality_report(spark, funds, transactions):
    catalogue = feed_catalog({"fund_master": funds, "other": transactions.select("state")})
    assert rows_of(catalogue) == [
        ("fund_master", 4, 5, "amfi_code,scheme_name,plan,expense_ratio_pct,risk_category", "amfi_code"), ("other", 5, 1, "state", "date/month"),
    ]
    nulls = quality.null_profile({"fund_master": funds}, (("fund_master", "risk_category"),))
    raw = spark.createDataFrame([(1, "SIP", 100.0), (1, "SIP", 600.0)], "amfi_code long, transaction_type string, amount_inr double")
    below = quality.sip_below_minimum(raw, spark.createDataFrame([(1, 500.0)], "amfi_code long, min_sip_amount double"))
    coverage = quality.key_coverage(funds, funds.where("amfi_code < 3"))
    found = quality.quality_report(catalogue, nulls, below, coverage).collect()
    text = " ".join(str(v) for r in found for v in r)
    assert len(found) >= 4 and "fund_master" in text and "risk_category" in text
