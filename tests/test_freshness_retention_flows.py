import datetime as dt

from fundspark.operators import investors, quality

D = dt.date


def _weekdays_after(last, as_of):
    n, d = 0, last + dt.timedelta(days=1)
    while d <= as_of:
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def _month(d):
    return d.year * 12 + d.month - 1


def test_nav_staleness_counts_weekdays_against_freshest_date(spark):
    funds = spark.createDataFrame(
        [(1, "Fri fund", "H"), (2, "Mon fund", "H"), (3, "No NAV", "H"), (4, "Old fund", "H")],
        "amfi_code long, scheme_name string, fund_house string",
    )
    kept = spark.createDataFrame(
        [
            (1, D(2025, 1, 2), 10.0), (1, D(2025, 1, 3), 11.0),  # last on a Friday
            (2, D(2025, 1, 6), 20.0),  # Monday: the freshest date overall
            (4, D(2024, 11, 29), 5.0),
            (9, D(2025, 1, 4), 7.0),  # a Saturday, fund absent from the master
        ],
        "amfi_code long, date date, nav double",
    )
    out = {r.amfi_code: r for r in quality.nav_staleness(funds, kept).collect()}
    assert set(out) == {1, 2, 3, 4, 9}
    assert all(r.as_of_date == D(2025, 1, 6) for r in out.values())
    assert out[1].business_days_behind == 1 and out[1].last_nav == 11.0 and not out[1].is_stale
    assert out[2].business_days_behind == 0
    assert out[3].last_nav_date is None and out[3].business_days_behind is None and out[3].is_stale
    assert out[4].business_days_behind == _weekdays_after(D(2024, 11, 29), D(2025, 1, 6)) and out[4].is_stale
    assert out[9].scheme_name is None and out[9].business_days_behind == 1
    earlier = {r.amfi_code: r.business_days_behind for r in quality.nav_staleness(funds, kept, "2025-01-03").collect()}
    assert earlier[2] == 0 and earlier[1] == 0


def test_retention_curve_matches_brute_force(spark):
    rows = [
        ("a", D(2023, 1, 5)), ("a", D(2023, 1, 20)), ("a", D(2023, 3, 1)),
        ("b", D(2023, 2, 10)), ("b", D(2023, 3, 10)), ("b", None),
        ("c", D(2024, 1, 1)), ("c", D(2024, 2, 1)),
        ("d", None),  # no dated transaction: in no cohort
    ]
    rows += [("hot", D(2023, 12, 1))] * 50 + [("hot", D(2024, 3, 3))] * 20  # one investor with many rows
    tx = spark.createDataFrame(rows, "investor_id string, transaction_date date")
    got = {
        (r.cohort_year, r.months_since_first): (r.eligible_investors, r.active_investors, r.retention_pct)
        for r in investors.investor_retention_curve(tx, max_months=3).collect()
    }
    seen = {}
    for inv, d in rows:
        if d is not None:
            seen.setdefault(inv, set()).add(_month(d))
    last = max(max(ms) for ms in seen.values())
    expected = {}
    for inv, ms in seen.items():
        first = min(ms)
        for k in range(0, min(last - first, 3) + 1):
            key = (first // 12, k)
            e, a = expected.get(key, (0, 0))
            expected[key] = (e + 1, a + ((first + k) in ms))
    assert set(got) == set(expected)
    for key, (e, a) in expected.items():
        assert got[key][:2] == (e, a)
        assert abs(got[key][2] - 100.0 * a / e) < 1e-12


def test_flow_momentum_uses_calendar_months(spark):
    from fundspark.operators import explore

    rows = [
        ("Eq", "2024-01", 10.0), ("Eq", "2024-02", -10.0), ("Eq", "2024-02", 5.0),  # two rows in one month
        ("Eq", "2024-04", None), ("Eq", "2024-05", 7.0), ("Eq", "2024-06", 1.0),
        ("Debt", "2024-01", 3.0), ("Debt", None, 99.0),
    ]
    inflows = spark.createDataFrame(rows, "category string, month string, net_inflow_crore double")
    got = {(r.category, r.month): r for r in explore.category_flow_momentum(inflows).collect()}
    assert set(got) == {("Eq", "2024-01"), ("Eq", "2024-02"), ("Eq", "2024-04"), ("Eq", "2024-05"),
                        ("Eq", "2024-06"), ("Debt", "2024-01")}
    feb = got[("Eq", "2024-02")]
    assert feb.net_inflow_crore == -5.0 and feb.rolling_3m_inflow_crore == 5.0 and feb.prior_3m_inflow_crore is None
    apr = got[("Eq", "2024-04")]  # window Feb..Apr: -5 and a null month
    assert apr.rolling_3m_inflow_crore == -5.0 and apr.months_in_window == 1 and apr.prior_3m_inflow_crore == 10.0
    assert apr.change_vs_prior_crore == -15.0 and apr.change_pct == -150.0
    may = got[("Eq", "2024-05")]  # prior window Dec..Feb sums to 5, window Mar..May to 7
    assert may.rolling_3m_inflow_crore == 7.0 and may.prior_3m_inflow_crore == 5.0
    jun = got[("Eq", "2024-06")]  # prior window Jan..Mar: 10 - 5 = 5
    assert jun.rolling_3m_inflow_crore == 8.0 and jun.prior_3m_inflow_crore == 5.0
    zero = explore.category_flow_momentum(spark.createDataFrame(
        [("X", "2024-01", 0.0), ("X", "2024-04", 2.0)], "category string, month string, net_inflow_crore double"
    )).where("month = '2024-04'").first()
    assert zero.prior_3m_inflow_crore == 0.0 and zero.change_pct is None
