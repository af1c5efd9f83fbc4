import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from fundspark.operators import returns, risk


def _nav(spark, navs, fund=1, start=dt.date(2024, 1, 1)):
    rows = [(fund, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(navs)]
    return spark.createDataFrame(rows, "amfi_code long, date date, nav double")


def test_sortino_uses_negative_days_only(spark):
    navs = [100.0, 110.0, 110.0 * 0.97, 110.0 * 0.97 * 0.96]
    out = risk.fund_sharpe_sortino(returns.daily_returns(_nav(spark, navs))).first()
    r = np.array([0.10, -0.03, -0.04])
    downside = math.sqrt(0.00125)
    assert math.isclose(out.sortino_ratio, (r.mean() * 252 - 0.065) / (downside * math.sqrt(252)), rel_tol=1e-9)
    assert math.isclose(out.sharpe_ratio, (r.mean() * 252 - 0.065) / (r.std(ddof=1) * math.sqrt(252)), rel_tol=1e-9)


def test_constant_nav_gives_nulls(spark):
    out = risk.fund_sharpe_sortino(returns.daily_returns(_nav(spark, [5.0] * 120))).first()
    assert out.sharpe_ratio is None and out.sortino_ratio is None
    roll = risk.rolling_sharpe(returns.daily_returns(_nav(spark, [5.0] * 120))).where(F.col("rolling_sharpe").isNotNull())
    assert roll.count() == 0


def test_alpha_beta_needs_thirty_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.01, 31)
    y = 0.001 + 2 * x
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(31)]
    fund = spark.createDataFrame([(1, d, float(v)) for d, v in zip(days, y)], "amfi_code long, date date, daily_return double")
    funds = spark.createDataFrame([(1, "F")], "amfi_code long, scheme_name string")
    idx30 = spark.createDataFrame([(d, float(v)) for d, v in zip(days[1:], x[1:])], "date date, index_return double")
    out = risk.fund_alpha_beta(fund, idx30, funds).first()
    assert out.pairs == 30 and math.isclose(out.beta, 2.0, rel_tol=1e-9) and math.isclose(out.alpha, 0.252, rel_tol=1e-9)
    idx29 = idx30.where(F.col("date") > days[1])
    out = risk.fund_alpha_beta(fund, idx29, funds).first()
    assert out.pairs == 29 and out.alpha is None and out.beta is None


def test_max_drawdown_dates(spark):
    nav = _nav(spark, [100, 120, 120, 90, 90, 120])
    out = returns.max_drawdown(nav).first()
    assert math.isclose(out.max_drawdown, -0.25)
    assert (out.worst_drawdown_peak, out.worst_drawdown_trough, out.worst_drawdown_recovery) == (
        "2024-01-03", "2024-01-04", "2024-01-06")
    out = returns.max_drawdown(_nav(spark, [100, 120, 120, 90, 90])).first()
    assert out.worst_drawdown_recovery == "Unrecovered"
    flat = returns.max_drawdown(_nav(spark, [100, 101, 102])).first()
    assert flat.max_drawdown == 0 and flat.worst_drawdown_peak == flat.worst_drawdown_trough == flat.worst_drawdown_recovery == "2024-01-01"


def test_var_cvar_interpolates(spark):
    r = [-0.04, -0.02, 0.0, 0.01, 0.03]
    df = spark.createDataFrame([(1, dt.date(2024, 1, i + 1), v) for i, v in enumerate(r)], "amfi_code long, date date, daily_return double")
    funds = spark.createDataFrame([(1, "F")], "amfi_code long, scheme_name string")
    out = risk.fund_var_cvar(df, funds).first()
    assert math.isclose(out.historical_var_95, -0.036) and math.isclose(out.historical_cvar_95, -0.04)
    approx = risk.fund_var_cvar_approx(df, funds).first()
    assert approx.historical_var_95 in r
    assert approx.historical_cvar_95 <= approx.historical_var_95


def test_rolling_sharpe_first_value_on_row_91(spark):
    rng = np.random.default_rng(5)
    navs = 100 * np.cumprod(1 + rng.normal(0, 0.01, 91))
    out = risk.rolling_sharpe(returns.daily_returns(_nav(spark, navs))).where(F.col("rolling_sharpe").isNotNull()).collect()
    assert len(out) == 1 and out[0].date == dt.date(2024, 1, 1) + dt.timedelta(days=90)


def test_cagr_leap_day_anchor(spark):
    start = dt.date(2022, 2, 28)
    navs = [100 + i * 0.01 for i in range((dt.date(2024, 2, 29) - start).days + 1)]
    out = risk.fund_cagr(_nav(spark, navs, start=start)).first()
    anchor_nav = navs[(dt.date(2023, 2, 28) - start).days]
    assert math.isclose(out.cagr_1yr, navs[-1] / anchor_nav - 1, rel_tol=1e-12)
    assert out.cagr_3yr is None


def test_correlation_is_symmetric_with_unit_diagonal(spark):
    rng = np.random.default_rng(9)
    a = 100 * np.cumprod(1 + rng.normal(0, 0.01, 60))
    b = 100 * np.cumprod(1 + rng.normal(0, 0.01, 60))
    nav = _nav(spark, a, 1).unionByName(_nav(spark, b, 2))
    funds = spark.createDataFrame([(1, "A"), (2, "B")], "amfi_code long, scheme_name string")
    out = {(r.fund_a, r.fund_b): r.correlation for r in risk.return_correlation(returns.daily_returns(nav), funds, [1, 2]).collect()}
    assert math.isclose(out[(1, 2)], out[(2, 1)]) and math.isclose(out[(1, 1)], 1.0) and math.isclose(out[(2, 2)], 1.0)
    ra, rb = a[1:] / a[:-1] - 1, b[1:] / b[:-1] - 1
    assert math.isclose(out[(1, 2)], np.corrcoef(ra, rb)[0, 1], rel_tol=1e-9)


def test_correlation_matches_brute_force_on_odd_series(spark):
    rng = np.random.default_rng(4)
    a = 100 * np.cumprod(1 + rng.normal(0, 0.01, 40))
    b = 100 * np.cumprod(1 + rng.normal(0, 0.01, 30))
    late = dt.date(2024, 1, 1) + dt.timedelta(days=39)
    nav = (
        _nav(spark, a, 1)
        .unionByName(_nav(spark, b, 2, start=dt.date(2024, 1, 11)))
        .unionByName(_nav(spark, [7.0] * 25, 3))  # constant: zero variance
        .unionByName(_nav(spark, [5.0, 6.0], 4, start=late))  # one return, on the last day of fund 1
    )
    funds = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "amfi_code long, scheme_name string")
    ids = [4, 1, 2, 3, 99, 1]  # 99 has no NAV and so no pairs; 1 is listed twice
    got = risk.return_correlation(returns.daily_returns(nav), funds, ids).toPandas()
    series = returns.daily_returns(nav).toPandas().pivot(index="date", columns="amfi_code", values="daily_return")
    expected = {}
    series[99] = np.nan
    for x in (4, 1, 2, 3, 99):
        for y in (4, 1, 2, 3, 99):
            both = series[[x, y]].dropna() if x != y else series[[x]].assign(_y=series[x]).dropna()
            cx, cy = both.iloc[:, 0].to_numpy(), both.iloc[:, 1].to_numpy()
            corr = None
            if len(cx) >= 2 and cx.std() > 0 and cy.std() > 0:
                corr = float(np.corrcoef(cx, cy)[0, 1])
            expected[(x, y)] = (len(cx), corr)
    assert len(got) == 25 and set(zip(got.fund_a, got.fund_b)) == set(expected)
    for row in got.itertuples():
        n, corr = expected[(row.fund_a, row.fund_b)]
        assert row.pairs == n, (row.fund_a, row.fund_b)
        if corr is None:
            assert row.correlation is None or math.isnan(row.correlation), (row.fund_a, row.fund_b)
        else:
            assert math.isclose(row.correlation, corr, rel_tol=1e-9, abs_tol=1e-12)
    assert got.loc[got.fund_a == 4, "scheme_name_a"].isna().all()


def test_density_integrates_to_about_one(spark):
    rng = np.random.default_rng(2)
    navs = 100 * np.cumprod(1 + rng.normal(0, 0.01, 300))
    out = risk.return_density(returns.daily_returns(_nav(spark, navs)), [1]).toPandas().sort_values("point_index")
    assert len(out) == 200
    assert abs(np.trapezoid(out.density, out.x) - 1.0) < 0.01


def test_correlation_of_no_funds_or_funds_without_prices(spark):
    series = spark.createDataFrame([(1, dt.date(2024, 1, 1), 0.1)], "amfi_code long, date date, daily_return double")
    funds = spark.createDataFrame([(1, "one")], "amfi_code long, scheme_name string")
    assert risk.return_correlation(series, funds, []).count() == 0
    got = {(r.fund_a, r.fund_b): (r.scheme_name_a, r.pairs, r.correlation) for r in risk.return_correlation(series, funds, [1, 9]).collect()}
    assert got == {(1, 1): ("one", 1, None), (1, 9): ("one", 0, None), (9, 1): (None, 0, None), (9, 9): (None, 0, None)}
