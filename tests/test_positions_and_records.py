"""Positions, SIP returns, lapse scores, one-year records, audits and overlaps on small made-up tables."""

import datetime as dt
from decimal import Decimal, getcontext

import pytest

from fundspark.operators import holdings_value, lapse, overlap, track_record

D = dt.date
TX_SCHEMA = "investor_id string, transaction_date date, amfi_code long, transaction_type string, amount_inr double"
FUNDS_SCHEMA = "amfi_code long, scheme_name string, category string, benchmark string"


def daily(spark, prices):
    """NAV rows from {fund: (first day, price of each following day)}."""
    rows = [(f, start + dt.timedelta(i), float(p)) for f, (start, ps) in prices.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "amfi_code long, date date, nav double")


def test_positions_count_repeats_and_set_unpriced_rows_apart(spark):
    nav = daily(spark, {1: (D(2024, 1, 1), [10, 20, 40])})
    tx = spark.createDataFrame([
        ("a", D(2024, 1, 1), 1, "SIP", 100.0), ("a", D(2024, 1, 1), 1, "SIP", 100.0), ("a", D(2024, 1, 2), 1, "Redemption", 60.0),
        ("a", None, 1, "Lumpsum", 5.0), ("a", D(2023, 1, 1), 1, "SIP", 5.0), ("a", D(2024, 1, 1), 1, "Switch", 7.0),
        ("b", D(2024, 1, 2), 1, "Redemption", 20.0), ("b", D(2024, 1, 1), 9, "SIP", 20.0)], TX_SCHEMA)
    out = {(r[0], r[1]): tuple(r)[2:] for r in holdings_value.investor_positions(tx, nav, holdings_value.latest_prices(nav)).collect()}
    assert out == {
        ("a", 1): (200.0, 60.0, 17.0, 40.0, 680.0, 2),
        ("b", 1): (0.0, 20.0, -1.0, 40.0, -40.0, 0),
        ("b", 9): (0.0, 0.0, 0.0, None, None, 1),
    }


def exact_rate(flows, value):
    """Annual rate by bisection in decimal arithmetic; flows are (days, amount)."""
    getcontext().prec = 40
    low, high = Decimal("1e-12"), Decimal("1e12")
    for _ in range(250):
        middle = (low * high).sqrt()
        if sum(Decimal(a) * middle ** (Decimal(d) / 365) for d, a in flows) < Decimal(value):
            low = middle
        else:
            high = middle
    return low


@pytest.mark.parametrize("prices", [(10, 11, 12, 13), (100, 5, 3, 0.01), (1, 40, 2, 900), (10, 10, 10, 10)])
def test_sip_return_solves_its_equation(spark, prices):
    # Prices hold from one instalment to the next; the last instalment falls on the last day.
    start, steps = D(2022, 1, 1), (0, 200, 401, 700)
    series = [p for p, a, b in zip(prices, steps, (*steps[1:], 701)) for _ in range(b - a)]
    nav = daily(spark, {1: (start, series), 2: (start, series[:300])})
    paid = (500.0, 700.0, 500.0, 900.0)
    rows = [("a", start + dt.timedelta(s), 1, "SIP", p) for s, p in zip(steps, paid)]
    tx = spark.createDataFrame([*rows, ("a", start, 2, "SIP", 10.0), ("a", None, 1, "SIP", 3.0)], TX_SCHEMA)
    out = {r.amfi_code: r for r in holdings_value.sip_annual_returns(tx, nav, holdings_value.latest_prices(nav)).collect()}
    value = sum(Decimal(a) / Decimal(p) for a, p in zip(paid, prices)) * Decimal(prices[-1])
    growth = exact_rate([(700 - s, a) for s, a in zip(steps, paid)], value)
    assert out[1].instalments == 4 and out[1].invested_inr == sum(paid)
    assert abs((1 + Decimal(out[1].annual_return)) / growth - 1) < Decimal("1e-11")
    assert out[2].annual_return is None and out[2].instalments == 1


def monthly(investor, first, months, fund=1):
    return [(investor, D(first.year + (first.month - 1 + m) // 12, (first.month - 1 + m) % 12 + 1, first.day), fund, "SIP", 1.0)
            for m in range(months)]


def test_lapse_scores_follow_the_past_and_ignore_later_rows(spark):
    rows = [r for i in range(20) for r in monthly(f"steady{i}", D(2023, 1, 5), 24)]
    # Each of these stopped a while before one of the earlier dates.
    rows += [r for i in range(12) for r in monthly(f"gone{i}", D(2023, 1, 5), 12 + i % 6)]
    rows += monthly("late", D(2023, 1, 5), 20) + monthly("new", D(2024, 6, 5), 5) + [("undated", None, 1, "SIP", 1.0)]
    score = lambda extra: {r.investor_id: r for r in lapse.sip_lapse_forecast(spark.createDataFrame(rows + extra, TX_SCHEMA)).collect()}
    out = score([])
    assert {"new", "undated", "gone0"}.isdisjoint(out)
    assert out["late"].lapsed and not out["steady1"].lapsed and out["late"].last_sip == D(2024, 8, 5)
    assert out["late"].lapse_score > out["steady1"].lapse_score
    again = score([("late", D(2024, 11, 20), 1, "SIP", 1.0)])  # after the cut, before the latest row
    assert {k: r.lapse_score for k, r in again.items()} == {k: r.lapse_score for k, r in out.items()}
    assert not again["late"].lapsed
    assert lapse.sip_lapse_forecast(spark.createDataFrame([], TX_SCHEMA)).count() == 0


def test_rolling_record_over_a_leap_year(spark):
    start = D(2023, 2, 27)
    nav = daily(spark, {1: (start, range(100, 100 + 370)), 2: (start, [5] * 365), 3: (start, [7] * 367)})
    funds = spark.createDataFrame(
        [(1, "One", "Equity", "NIFTY 100 TRI"), (2, "Two", "Equity", None), (3, "Three", "Equity", "Other TRI")], FUNDS_SCHEMA)
    closes = spark.createDataFrame(
        [("NIFTY100", D(2023, 2, 28), 10.0), ("NIFTY100", D(2024, 2, 28), 50.0), ("NIFTY100", D(2024, 2, 28), 40.0),
         ("NIFTY100", D(2024, 3, 1), 10.0)], "index_name string, date date, close_value double")
    out = {r.amfi_code: r for r in track_record.rolling_return_record(nav, funds, closes).collect()}
    assert set(out) == {1, 3}
    price = lambda day: 100 + (day - start).days
    pairs = [(D(2024, 2, 27), start), (D(2024, 2, 28), D(2023, 2, 28)), (D(2024, 2, 29), D(2023, 2, 28)),
             (D(2024, 3, 1), D(2023, 3, 1)), (D(2024, 3, 2), D(2023, 3, 2))]
    returns = [price(a) / price(b) - 1 for a, b in pairs]
    assert out[1].index_name == "NIFTY100" and out[1].windows == 5 and out[1].loss_share == 0
    assert out[1].mean_return == pytest.approx(sum(returns) / 5) and out[1].best_return == pytest.approx(max(returns))
    assert out[1].beat_share == 0.5  # the first window has no earlier close; the index wins two and loses two
    assert out[3].index_name is None and out[3].beat_share is None and out[3].windows == 2


def test_audit_repeats_rows_and_keeps_missing_figures(spark):
    reported = "return_1yr_pct return_3yr_pct return_5yr_pct alpha beta sharpe_ratio sortino_ratio max_drawdown_pct".split()
    performance = spark.createDataFrame(
        [(1, "x", *[12.0] * 8), (1, "x", *[12.0] * 8), (2, "y", None, *[1.0] * 7), (8, "z", *[1.0] * 8)],
        "amfi_code long, scheme_name string, " + ", ".join(f"{c} double" for c in reported))
    funds = spark.createDataFrame([(1, "One", "", ""), (2, "Two", "", "")], FUNDS_SCHEMA)
    computed = "cagr_1yr cagr_3yr cagr_5yr_max alpha beta sharpe_ratio sortino_ratio max_drawdown".split()
    metrics = spark.createDataFrame([(1, *[0.5] * 8)], "amfi_code long, " + ", ".join(f"{c} double" for c in computed))
    out = [tuple(r) for r in track_record.reported_metric_audit(performance, funds, metrics).collect()]
    assert len(out) == 24 and out.count((1, "One", "return_1yr_pct", 12.0, 50.0, -38.0)) == 2
    assert (1, "One", "beta", 12.0, 0.5, 11.5) in out and (2, "Two", "return_1yr_pct", None, None, None) in out


@pytest.mark.parametrize("block_funds", [1, 2000])
def test_overlap_is_the_same_in_blocks(spark, block_funds):
    old, new = "2025-09-30", "2025-12-31"
    held = [(1, "A", 10.0, new), (1, "A", 5.0, new), (1, "B", 20.0, new), (1, "C", 90.0, old), (2, "A", 12.0, old), (2, "B", 30.0, old),
            (3, "B", 32.0, new), (4, "C", 50.0, new), (5, "A", 99.0, new), (6, "B", 40.0, None), (4, "B", 0.0, new)]
    holdings = spark.createDataFrame(held, "amfi_code long, stock_symbol string, weight_pct double, portfolio_date string")
    funds = spark.createDataFrame([(i, f"F{i}", "Debt" if i == 5 else "Equity", None) for i in range(1, 7)], FUNDS_SCHEMA)
    out = sorted(tuple(r) for r in overlap.fund_overlap(holdings, funds, block_funds=block_funds).collect())
    assert out == [
        (1, "F1", 1, 2, "F2", 2, 32.0), (1, "F1", 2, 3, "F3", 1, 20.0), (2, "F2", 1, 1, "F1", 2, 32.0),
        (2, "F2", 2, 3, "F3", 1, 30.0), (3, "F3", 1, 2, "F2", 1, 30.0), (3, "F3", 2, 1, "F1", 1, 20.0)]
