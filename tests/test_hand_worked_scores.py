"""Scores, rankings and risk reports on small made-up tables whose results are worked out by hand."""

import datetime as dt
import statistics

import pytest

from fundspark.operators import investors, returns, risk, scoring
from fundspark.plans import analytics, ingest

METRICS = """amfi_code long, cagr_1yr double, cagr_3yr double, cagr_5yr_max double, sharpe_ratio double, sortino_ratio double, alpha double, beta double,
max_drawdown double, worst_drawdown_peak date, worst_drawdown_trough date, worst_drawdown_recovery date"""
FUNDS = "amfi_code long, scheme_name string, fund_house string, category string, plan string, expense_ratio_pct double, risk_category string"
DAY = dt.date(2024, 1, 1)


def day(k):
    return DAY + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def funds(spark):
    rows = [(k, f"fund {k}", "house", "Equity", "Direct", cost, level) for k, cost, level in
            [(1, 0.5, "Low"), (2, 1.0, "Moderate"), (3, 0.5, "Moderately High"), (4, 1.0, "Moderate"), (5, 0.1, None)]]
    return spark.createDataFrame(rows, FUNDS)


def test_scorecard_ranks_ties_by_id_and_nulls_last(spark, funds):
    figures = {1: (0.3, 2.0, 0.1, -0.1), 2: (0.1, 1.0, 0.05, -0.3), 3: (0.1, 3.0, None, -0.2), 4: (0.1, 1.0, 0.05, -0.3), 77: (9.0, 9.0, 9.0, 0.0)}
    metrics = [(k, None, c, None, s, None, a, None, d, None, None, None) for k, (c, s, a, d) in figures.items()]
    card = scoring.fund_scorecard(funds, spark.createDataFrame(metrics, METRICS))
    got = {r.amfi_code: (r.rank_overall, r.composite_score and round(r.composite_score, 6)) for r in card.collect()}
    # Fund 1: 0.3 * 100 + 0.25 * 75 + 0.2 * 100 + 0.15 * 87.5 + 0.1 * 100; funds without metrics or master row have no score.
    assert got == {1: (1, 91.875), 2: (2, 43.75), 4: (3, 43.75), 3: (4, None)}
    assert [r.amfi_code for r in scoring.scorecard_leaders(card, 2).orderBy("rank_overall").collect()] == [1, 2]


def test_growth_and_tracking_error_of_leaders(spark):
    prices = {1: [10.0, 11.0, 11.0, 12.1], 2: [5.0, 5.0, 5.0, 5.0]}
    nav = spark.createDataFrame([(k, day(n), p) for k, own in prices.items() for n, p in enumerate(own)] + [(1, dt.date(2020, 1, 1), 1.0)], "amfi_code long, date date, nav double")
    closes = spark.createDataFrame(
        [(day(n), "NIFTY100", v) for n, v in enumerate([100.0, 105.0, 105.0, 126.0])] + [(day(1), "OTHER", 1.0)], "date date, index_name string, close_value double")
    leaders = spark.createDataFrame([(1, "one")], "amfi_code long, scheme_name string")
    got = {(r.series, r.date): round(r.rebased, 6) for r in scoring.rebased_growth(nav, closes, leaders).collect()}
    assert got == {("1", day(0)): 100, ("1", day(1)): 110, ("1", day(2)): 110, ("1", day(3)): 121,
                   ("NIFTY100", day(0)): 100, ("NIFTY100", day(1)): 105, ("NIFTY100", day(2)): 105, ("NIFTY100", day(3)): 126}
    row, = scoring.tracking_error(nav, closes, leaders).collect()
    assert row.pairs == 3 and row.tracking_error == pytest.approx(statistics.stdev([0.1 - 0.05, 0.0, 0.1 - 0.2]) * 252 ** 0.5)


def test_drawdowns_are_measured_from_the_highest_price_so_far(spark):
    nav = spark.createDataFrame([(1, day(k), p) for k, p in enumerate([10.0, 8.0, 12.0, 9.0])] + [(2, day(0), 3.0)], "amfi_code long, date date, nav double")
    got = {(r.amfi_code, r.date): round(r.drawdown, 6) for r in returns.drawdown_series(nav).collect()}
    assert got == {(1, day(0)): 0, (1, day(1)): -0.2, (1, day(2)): 0, (1, day(3)): -0.25, (2, day(0)): 0}


def test_riskiest_and_safest_funds(spark):
    var = spark.createDataFrame([(1, "a", -0.03, -0.04), (2, "b", -0.01, -0.02), (3, "c", -0.03, -0.05), (4, "d", None, None)],
                                "amfi_code long, scheme_name string, historical_var_95 double, historical_cvar_95 double")
    got = [(r.tail_group, r.rank_in_group, r.amfi_code) for r in risk.tail_risk_extremes(var, 2).collect()]
    assert sorted(got) == [("riskiest", 1, 1), ("riskiest", 2, 3), ("safest", 1, 2), ("safest", 2, 1)]


def test_recommendations_within_an_appetite(spark, funds):
    reported = spark.createDataFrame([(1, 9.0), (2, 1.5), (3, None), (4, 1.5), (5, 9.0)], "amfi_code long, sharpe_ratio double")
    got = scoring.recommend_funds(funds, reported, " Moderate ", 3).collect()
    assert [(r["rank"], r.amfi_code) for r in got] == [(1, 2), (2, 4), (3, 3)]
    with pytest.raises(ValueError):
        scoring.recommend_funds(funds, reported, "reckless")


def test_cohort_is_the_year_of_the_first_dated_transaction(spark):
    rows = [(1, "A", dt.date(2023, 1, 1), 1, "SIP", 5.0), (2, "A", dt.date(2022, 12, 31), 2, "Redemption", 5.0), (3, "A", None, 1, "SIP", 5.0),
            (4, "B", None, 1, "SIP", 5.0), (5, "C", dt.date(2024, 2, 29), 1, "Switch", 5.0), (6, "C", dt.date(2024, 2, 29), 1, "Switch", 5.0)]
    tx = spark.createDataFrame(rows, "transaction_id long, investor_id string, transaction_date date, amfi_code long, transaction_type string, amount_inr double")
    got = {r.transaction_id: r.cohort_year for r in investors.investor_cohort_tags(tx).collect()}
    assert got == {1: 2022, 2: 2022, 3: 2022, 4: None, 5: 2024, 6: 2024}


def test_cohorts_of_stored_transactions(spark, small_dir, out_dir):
    stored = ingest.clean_investor_transactions(spark, small_dir, out_dir)
    tags = analytics.investor_cohort_tags(spark, small_dir, stored)
    assert tags.inputFiles() and all(out_dir in name for name in tags.inputFiles())  # the raw feed is not read
    assert tags.exceptAll(analytics.investor_cohort_tags(spark, small_dir)).count() == 0
    assert tags.count() == stored.count()
