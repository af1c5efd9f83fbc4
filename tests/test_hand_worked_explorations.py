"""Exploratory tables and dashboard datasets on small made-up tables whose results are worked out by hand."""

import datetime as dt

import pytest

from fundspark.operators import dashboard, explore, portfolio, reports

D = dt.date


def values(df, *columns):
    """Rows as sorted tuples, doubles to nine places."""
    picked = df.select(*columns) if columns else df
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in picked.collect()), key=str)


def same(*rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        ("A", D(2023, 12, 31), "SIP", 100.0, "Kerala", "T30", "18-25", "F", "UPI"),
        ("A", D(2023, 12, 31), "SIP", 100.0, "Kerala", "T30", "18-25", "F", "UPI"),  # repeated
        ("B", D(2024, 1, 1), "SIP", 300.0, "Kerala", "B30", "18-25", "M", "Cheque"),
        ("B", None, "Lumpsum", 250.0, "Goa", None, None, "M", "UPI"),
        ("C", D(2024, 2, 29), "Redemption", 50.0, None, "B30", "26-35", None, "UPI"),
        ("C", D(2024, 3, 1), "SIP", 1000.0, "Kerala", "B30", "18-25", "M", "Cheque"),
        ("D", D(2024, 3, 2), "Lumpsum", 200.0, "Goa", "T30", None, "F", None),
    ]
    return spark.createDataFrame(rows, "investor_id string, transaction_date date, transaction_type string, amount_inr double, "
                                       "state string, city_tier string, age_group string, gender string, payment_mode string")


@pytest.fixture(scope="module")
def funds(spark):
    rows = [(1, "One", "H1", "Equity"), (2, "One", "H1", "Debt"), (3, "Two", None, "Equity")]
    return spark.createDataFrame(rows, "amfi_code long, scheme_name string, fund_house string, category string")


@pytest.fixture(scope="module")
def nav(spark):
    days = [(1, D(2021, 12, 31) + dt.timedelta(n), p) for n, p in enumerate([9.0, 2.005, 3.0, 3.0, 3.0, 3.0, 4.02])]
    return spark.createDataFrame(days + [(3, D(2022, 1, 1), 0.001), (3, D(2022, 1, 6), 1.0), (2, D(2022, 1, 1), 1.0), (99, D(2022, 1, 1), 5.0)],
                                 "amfi_code long, date date, nav double")


@pytest.fixture(scope="module")
def aum(spark):
    rows = [(D(2024, 12, 31), "H1", 1.0, 10.0), (D(2024, 12, 31), "H1", 3.0, 30.0), (D(2024, 12, 31), "h1", 5.0, 50.0),
            (D(2025, 3, 31), "H1", 2.0, 20.0), (D(2025, 3, 31), "H2", None, None), (D(2021, 12, 31), "H1", 9.0, 90.0)]
    return spark.createDataFrame(rows, "date date, fund_house string, aum_lakh_crore double, aum_crore double")


@pytest.fixture(scope="module")
def sip(spark):
    rows = [("2024-01", 80.0, 1.0, 7.0), ("2024-02", 100.0, 1.0, 7.0), ("2024-03", None, 1.0, 7.0), ("2024-04", 100.0, 1.0, 7.0), ("2024-05", 90.05, 2.0, 8.0)]
    return spark.createDataFrame(rows, "month string, sip_inflow_crore double, active_sip_accounts_crore double, sip_aum_lakh_crore double")


def test_shares_of_transactions(transactions):
    assert values(explore.age_group_share(transactions), "age_group", "transaction_count", "share_pct") == same(
        ("18-25", 4, 400 / 7), (None, 2, 200 / 7), ("26-35", 1, 100 / 7))
    assert values(explore.gender_value_share(transactions), "gender", "total_amount", "share_pct") == same(
        ("F", 400.0, 20.0), ("M", 1550.0, 77.5), (None, 50.0, 2.5))
    assert values(explore.city_tier_value_share(transactions), "city_tier", "total_amount", "share_pct") == same(
        ("T30", 400.0, 20.0), ("B30", 1350.0, 67.5), (None, 250.0, 12.5))
    assert values(explore.payment_share_by_year(transactions), "year", "payment_mode", "total_amount", "share_pct") == same(
        (2023, "UPI", 200.0, 100.0), (2024, "Cheque", 1300.0, 130000 / 1350), (2024, "UPI", 50.0, 5000 / 1350))


def test_states_and_payment_modes(transactions):
    assert values(explore.sip_by_state(transactions), "state", "total_sip") == [("Kerala", 1500.0)]
    # Two modes are equally frequent in Kerala and in Goa; the first by name wins and null is last.
    assert values(reports.preferred_payment_mode(transactions)) == same(("Kerala", "Cheque", 2), ("Goa", "UPI", 1), (None, "UPI", 1))
    states = "state", "transaction_count", "total_amount_inr"
    assert values(dashboard.top_states(transactions), *states) == same(("Kerala", 4, 1500.0), ("Goa", 2, 450.0), (None, 1, 50.0))
    assert values(dashboard.top_states(transactions, 1), *states) == [("Kerala", 4, 1500.0)]


def test_spread_of_amounts_and_returns(spark, transactions, funds):
    box = "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count"
    assert values(explore.sip_amount_spread(transactions), "age_group", *box) == [("18-25", 4, 100.0, 200.0, 475.0, 100.0, 1000.0, 0)]
    reported = spark.createDataFrame([(1, v) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None)] + [(2, None), (99, 5.0)], "amfi_code long, return_3yr_pct double")
    assert values(explore.category_return_spread(reported, funds), "category", *box) == [("Equity", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]


def test_monthly_industry_tables(spark, aum, sip):
    assert values(explore.year_end_aum(aum), "year", "fund_house", "aum_lakh_crore") == same((2024, "H1", 2.0), (2024, "h1", 5.0))
    assert values(explore.sip_trend(sip), "month", "running_max", "is_all_time_high", "is_latest_high") == same(
        ("2024-01", 80.0, True, False), ("2024-02", 100.0, True, False), ("2024-03", 100.0, False, False),
        ("2024-04", 100.0, True, True), ("2024-05", 100.0, False, False))
    assert values(dashboard.sip_growth_kpis(sip), "latest_month", "latest_inflow_crore", "active_sip_accounts_crore", "sip_aum_lakh_crore",
                  "first_month", "growth_pct") == [("2024-05", 90.05, 2.0, 8.0, "2024-01", 12.6)]
    flows = spark.createDataFrame([("2024-01", "Gold", 1.0), ("2024-01", "Gold", 2.0), ("2022-01", "Gold", None), ("2023-12", "Debt", -4.0)],
                                  "month string, category string, net_inflow_crore double")
    cells = {("Gold", "2024-01"): 3.0, ("Debt", "2023-12"): -4.0}
    assert values(explore.category_inflow_matrix(flows), "category", "month", "net_inflow_crore") == same(
        *[(c, m, cells.get((c, m))) for c in ("Gold", "Debt") for m in ("2022-01", "2023-12", "2024-01")])
    assert values(explore.category_inflows_by_year(flows), "category", "year", "net_inflow_crore") == same(
        ("Gold", "2024", 3.0), ("Gold", "2022", 0.0), ("Debt", "2023", -4.0))


def test_headline_figures(spark, funds, transactions, aum, sip):
    folios = spark.createDataFrame([("2024-05", 12.0), ("2024-01", 10.0)], "month string, total_folios_crore double")
    row, = dashboard.headline_kpis(funds, transactions, aum, folios, sip).collect()
    assert row.asDict() == {
        "total_schemes": 3, "fund_houses": 1, "total_investors": 4, "total_transactions": 7, "sip_count": 4, "sip_total": 1500.0,
        "lumpsum_count": 2, "lumpsum_total": 450.0, "redemption_count": 1, "redemption_total": 50.0, "invested_total": 1950.0,
        "total_aum_crore": 20.0, "total_folios_crore": 12.0, "latest_sip_inflow": 90.05}


def test_price_tables(spark, nav, funds):
    # Funds that share a name are one series here; ids without a fund are left out.
    january = nav.where("date >= '2022-01-01'")
    assert values(reports.monthly_average_nav(january, funds)) == same(("One", 2022, 1, 2.7179), ("Two", 2022, 1, 0.5005))
    assert values(reports.monthly_average_nav(january, funds, 1)) == [("One", 2022, 1, 2.7179)]
    shaded = explore.nav_trends(nav.where("amfi_code = 3"), funds, [("dip", "2022-01-02", "2022-01-06")])
    assert values(shaded, "date", "shaded_period") == same((D(2022, 1, 1), None), (D(2022, 1, 6), "dip"))
    ids = spark.createDataFrame([(1,), (3,)], "amfi_code long")
    assert values(dashboard.sampled_nav_trend(nav, funds, ids), "amfi_code", "date", "nav", "rebased") == same(
        (1, D(2022, 1, 1), 2.01, 100.0), (1, D(2022, 1, 6), 4.02, 200.0), (3, D(2022, 1, 1), 0.0, 0.0))
    closes = spark.createDataFrame([(D(2022, 1, n), "NIFTY50", 50.0 * n) for n in range(1, 8)] + [(D(2022, 1, 1), "OTHER", 1.0)],
                                   "date date, index_name string, close_value double")
    assert values(dashboard.sampled_index_trend(closes), "date", "value", "rebased") == same((D(2022, 1, 1), 50.0, 100.0), (D(2022, 1, 6), 300.0, 600.0))


def test_largest_funds_and_holdings(spark, funds):
    reported = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None), (3, 7.0), (99, 100.0)], "amfi_code long, aum_crore double")
    assert values(reports.top_funds_by_aum(reported, funds, 4), "rank", "amfi_code") == [(1, 3), (2, 1), (3, 1), (4, 2)]
    old, new = D(2025, 9, 30), D(2025, 12, 31)
    held = [(1, "A", "IT", 10.0, 10.0, new), (1, "A", "IT", 10.0, 20.0, old), (1, "B", None, 10.0, 10.0, old), (1, "C", "Auto", 20.0, None, old),
            (2, "A", "IT", 90.0, 500.0, new), (99, "A", "IT", 90.0, 500.0, new)]
    holdings = spark.createDataFrame([(f, s, s, sector, w, v, day) for f, s, sector, w, v, day in held],
                                     "amfi_code long, stock_symbol string, stock_name string, sector string, weight_pct double, market_value_cr double, portfolio_date date")
    assert values(reports.top_holdings(holdings, funds), "amfi_code", "holding_rank", "stock_symbol", "portfolio_date") == same(
        (1, 1, "C", old), (1, 2, "A", old), (1, 3, "A", new), (2, 1, "A", new))
    assert values(portfolio.sector_allocation(holdings, funds), "sector", "market_value_cr", "share_pct") == same(
        ("IT", 30.0, 75.0), (None, 10.0, 25.0), ("Auto", None, None))
    hhi = spark.createDataFrame([(2, "b", 0.5), (1, "a", 0.5), (3, "c", 0.2)], "amfi_code long, scheme_name string, sector_hhi double")
    assert values(portfolio.concentration_extremes(hhi, 2), "concentration_group", "rank_in_group", "amfi_code") == same(
        ("most", 1, 1), ("most", 2, 2), ("least", 1, 3), ("least", 2, 1))


def test_bands_follow_the_rounded_figures(spark):
    var = spark.createDataFrame([(1, "a", -0.02, -0.025), (2, "b", -0.020001, -0.025001), (3, "c", -0.01, -0.015), (4, "d", None, None)],
                                "amfi_code long, scheme_name string, historical_var_95 double, historical_cvar_95 double")
    assert values(dashboard.tail_risk_bands(var), "amfi_code", "var_band", "cvar_band") == [
        (1, "elevated", "elevated"), (2, "severe", "severe"), (3, "moderate", "moderate"), (4, "moderate", "moderate")]
    text = "scheme_name", "fund_house", "category", "plan"
    numbers = "cagr_1yr", "cagr_3yr", "sharpe_ratio", "sortino_ratio", "alpha", "max_drawdown", "expense_ratio_pct", "composite_score"
    scores = [74.995, 74.994, 54.995, 35.0, 34.994, None]
    card = spark.createDataFrame(
        [(k, k, *text, 0.1, None, 1.005, 2.0, -0.12345, -0.5, 0.125, score) for k, score in enumerate(scores, 1)],
        ", ".join(["rank_overall long, amfi_code long", *[f"{c} string" for c in text], *[f"{c} double" for c in numbers]]))
    banded = dashboard.scorecard_bands(card)
    assert values(banded, "amfi_code", "composite_score", "band") == [
        (1, 75.0, "excellent"), (2, 74.99, "good"), (3, 55.0, "good"), (4, 35.0, "average"), (5, 34.99, "below"), (6, None, "below")]
    assert values(banded.where("amfi_code = 1"), "cagr_1yr_pct", "cagr_3yr_pct", "sharpe_ratio", "alpha_pct", "max_drawdown_pct", "expense_ratio_pct") == [
        (10.0, None, 1.01, -12.35, -50.0, 0.125)]


def test_fund_performance_and_what_is_built_on_it(spark):
    master = spark.createDataFrame(
        [(1, "One", "H1", "Equity", "Large", "Direct", "Low", 0.5), (2, "Two", None, "Debt", "Gilt", "Direct", None, 1.0), (3, "Three", "H3", "Debt", "Gilt", "Regular", None, 1.0)],
        "amfi_code long, scheme_name string, fund_house string, category string, sub_category string, plan string, risk_category string, expense_ratio_pct double")
    measures = ["return_1yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta", "sortino_ratio", "max_drawdown_pct"]
    rows = [(1, 1.5, 12.345, 3.0, 300_000.0, "High"), (1, 1.5, 12.345, 3.0, 300_000.0, "High"),  # repeated
            (2, None, 4.0, 2.0, None, ""), (2, 2.0, 0.0, 2.0, 5.0, None), (99, 9.0, 5.0, 1.0, 900_000.0, "Low")]
    reported = spark.createDataFrame(
        [(k, "n" * 40, "sub", r3, sd, sharpe, aum, 3, grade, *[1.0] * len(measures)) for k, sharpe, r3, sd, aum, grade in rows],
        "amfi_code long, scheme_name string, category string, return_3yr_pct double, std_dev_ann_pct double, sharpe_ratio double, aum_crore double, "
        "morningstar_rating int, risk_grade string, " + ", ".join(f"{m} double" for m in measures))
    table = dashboard.fund_performance_table(master, reported)
    assert [(r.amfi_code, r.scheme_name, r.category, r.sharpe_ratio) for r in table.collect()] == [
        (2, "Two", "Debt", 2.0), (1, "One", "Equity", 1.5), (1, "One", "Equity", 1.5), (2, "Two", "Debt", None)]
    assert [tuple(r) for r in dashboard.fund_facets(table).select("facet", "value").collect()] == [
        ("category", "Debt"), ("category", "Equity"), ("fund_house", "H1"), ("plan", "Direct"), ("risk_grade", "High")]
    assert values(dashboard.risk_grade_distribution(table), "grade", "fund_count") == [("High", 2), ("Unknown", 2)]
    # No return, no point; a fund without known size gets the smallest bubble.
    assert values(dashboard.risk_scatter(reported), "amfi_code", "name", "return_3yr", "std_dev", "aum", "bubble_size") == same(
        *[(1, "n" * 30, 12.35, 3.0, 300_000.0, 10.0)] * 2, (2, "n" * 30, 4.0, 2.0, 0.0, 5.0), (99, "n" * 30, 5.0, 1.0, 900_000.0, 22.0))
    assert values(explore.risk_return_profile(reported, master)) == same(
        *[(1, "One", "Equity", 12.345, 3.0, 300_000.0)] * 2, (2, "Two", "Debt", 4.0, 2.0, None), (2, "Two", "Debt", 0.0, 2.0, 5.0))


def test_plain_totals(spark, transactions):
    assert values(dashboard.city_tier_summary(transactions), "city_tier", "transaction_count", "total_amount") == same(
        ("T30", 3, 400.0), ("B30", 3, 1350.0), (None, 1, 250.0))
    assert values(dashboard.payment_mode_summary(transactions), "payment_mode", "transaction_count", "total_amount") == same(
        ("UPI", 4, 500.0), ("Cheque", 2, 1300.0), (None, 1, 200.0))
    flows = spark.createDataFrame([("Gold", 1.0), ("Gold", 2.0), ("Debt", 3.0), ("Debt", None), ("Gilt", None)], "category string, net_inflow_crore double")
    assert values(dashboard.category_inflow_totals(flows), "category", "net_inflow_crore") == same(("Gold", 3.0), ("Debt", 3.0), ("Gilt", None))
    assert values(dashboard.category_inflow_totals(flows, 1), "category", "net_inflow_crore") == [("Debt", 3.0)]
