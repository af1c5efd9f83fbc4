"""Investor and portfolio operators on small made-up transactions and holdings."""

import datetime as dt
import math

from fundspark.operators import investors, portfolio

D = dt.date
TX_SCHEMA = "investor_id string, transaction_date date, amfi_code long, transaction_type string, amount_inr double"


def test_redemption_only_cohort(spark):
    tx = spark.createDataFrame(
        [("A", D(2022, 3, 1), 1, "SIP", 100.0), ("A", D(2022, 4, 1), 2, "Lumpsum", 300.0),
         ("B", D(2023, 1, 5), 1, "Redemption", 5e7), ("C", None, 1, "SIP", 10.0)],
        TX_SCHEMA,
    )
    funds = spark.createDataFrame([(1, "One"), (2, "Two")], "amfi_code long, scheme_name string")
    out = {r.cohort_year: r for r in investors.cohort_summary(tx, funds).collect()}
    assert set(out) == {2022, 2023}
    assert out[2022].top_fund == "Two" and out[2022].avg_sip_amount_inr == 100.0
    assert math.isclose(out[2022].gross_invested_cr, 400 / 1e7)
    assert out[2023].avg_sip_amount_inr == 0 and out[2023].gross_invested_cr == 0
    assert math.isclose(out[2023].net_invested_cr, -5.0) and out[2023].top_fund == "N/A"


def _sips(investor, gaps, start=D(2024, 1, 1)):
    days = [start]
    for g in gaps:
        days.append(days[-1] + dt.timedelta(days=g))
    return [(investor, d, 1, "SIP", 100.0) for d in days]


def test_sip_continuity_thresholds(spark):
    rows = _sips("FIVE", [30] * 4) + _sips("OK35", [30, 35, 30, 30, 30]) + _sips("RISK", [30, 36, 30, 30, 30])
    rows += _sips("SAME", [0, 31, 31, 31, 31])  # a same-day pair gives a zero gap
    out = {r.investor_id: r for r in investors.sip_continuity(spark.createDataFrame(rows, TX_SCHEMA)).collect()}
    assert "FIVE" not in out
    assert out["OK35"].max_gap_days == 35 and not out["OK35"].is_at_risk
    assert out["RISK"].max_gap_days == 36 and out["RISK"].is_at_risk
    assert out["SAME"].num_sips == 6 and math.isclose(out["SAME"].avg_gap_days, 124 / 5)
    summary = investors.sip_continuity_summary(investors.sip_continuity(spark.createDataFrame(rows, TX_SCHEMA))).first()
    assert summary.eligible_investors == 3 and summary.at_risk_investors == 1
    assert math.isclose(summary.at_risk_pct, 100 / 3)


def test_sip_continuity_matches_brute_force(spark, small_dir):
    from fundspark.plans.tables import FundTables

    tx = FundTables(spark, small_dir).transactions
    got = {r.investor_id: (r.num_sips, r.max_gap_days) for r in investors.sip_continuity(tx).collect()}
    rows = tx.where("transaction_type = 'SIP' AND transaction_date IS NOT NULL").select("investor_id", "transaction_date").collect()
    by_inv = {}
    for r in rows:
        by_inv.setdefault(r.investor_id, []).append(r.transaction_date)
    expected = {}
    for inv, days in by_inv.items():
        days.sort()
        if len(days) >= 6:
            expected[inv] = (len(days), max((b - a).days for a, b in zip(days, days[1:])))
    assert got == expected


def test_sector_hhi(spark):
    holdings = spark.createDataFrame(
        [(1, "A", 30.0), (1, "A", 30.0), (1, "B", 40.0), (1, None, 5.0), (2, "A", 50.0)],
        "amfi_code long, sector string, weight_pct double",
    )
    funds = spark.createDataFrame([(1, "Eq", "Equity"), (2, "Debt fund", "Debt")], "amfi_code long, scheme_name string, category string")
    out = portfolio.sector_hhi(portfolio.sector_weights(holdings, funds)).collect()
    assert len(out) == 1 and math.isclose(out[0].sector_hhi, 0.52)
