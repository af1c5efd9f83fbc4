"""Known prices, investor reach, growth sources and the risk backtest against plain versions of each."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from compare import diff

from fundspark.operators.growth_sources import asset_growth_sources
from fundspark.operators.known_prices import known_at, nav_known_history
from fundspark.operators.reach import daily_summaries, investor_reach, investors_between
from fundspark.operators.risk_backtest import tail_risk_backtest
from fundspark.plans import analytics
from fundspark.plans.result_sql import result_statements

START, ARRIVAL = dt.date(2024, 1, 1), dt.datetime(2024, 3, 1)
TX = "investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr double"


def daily_prices(rows):
    """First received row per fund and day, if its price is above 0, carried forward to the next."""
    firsts = {}
    for fund, day, nav, arrived in sorted(rows, key=lambda r: r[3]):
        firsts.setdefault((fund, day), nav)
    out = {}
    for fund in {f for f, _ in firsts}:
        days = sorted(day for f, day in firsts if f == fund and (firsts[f, day] or 0) > 0)
        for day, after in zip(days, [*days[1:], None]):
            for k in range(((after - day).days if after else 1)):
                out[fund, day + dt.timedelta(days=k)] = firsts[fund, day]
    return out


def test_known_prices_at_every_moment(spark):
    random.seed(6)
    moments = random.sample(range(500), 120)  # no two rows arrive together
    rows = [(k % 3, START + dt.timedelta(days=random.choice([k // 4, random.randrange(30)])), random.choice([None, 0.0, 5.0, 6.0, 7.0]),
             ARRIVAL + dt.timedelta(minutes=moment)) for k, moment in enumerate(moments)]
    history = nav_known_history(spark.createDataFrame(rows, "amfi_code long, date date, nav double, received_at timestamp"))
    got = history.collect()
    for moment in [*sorted(r[3] for r in rows), ARRIVAL - dt.timedelta(days=1)]:
        known = {(r.amfi_code, r.date): r.nav for r in got if r.known_from <= moment and (r.known_to is None or r.known_to > moment)}
        assert known == daily_prices([r for r in rows if r[3] <= moment])
    periods = defaultdict(list)
    for r in got:
        periods[r.amfi_code, r.date].append((r.known_from, r.known_to, r.nav))
    for own in map(sorted, periods.values()):
        assert own[-1][1] is None and all(a[1] == b[0] and a[2] != b[2] for a, b in zip(own, own[1:]))
    assert {(r.amfi_code, r.date): r.nav for r in known_at(history, "2030-01-01").collect()} == daily_prices(rows)


def test_reach_counts_an_investor_once_in_a_span(spark):
    random.seed(7)
    rows = [(f"INV{random.randrange(3000)}", random.randrange(2), START + dt.timedelta(days=random.choice([3, 40, 45, 130, 400])), "SIP", 1.0) for _ in range(9000)]
    rows += [rows[0]] * 3 + [("INV1", 0, None, "SIP", 1.0), ("one", 7, START, "Switch", 1.0)]
    summaries = daily_summaries(spark.createDataFrame(rows, TX))
    got = {(r.amfi_code, r.month, r.span_months): r.investors for r in investor_reach(summaries).collect()}
    assert len(got) == (14 + 14 + 1) * 3 and got[7, "2024-01", 12] == 1 and got[0, "2024-04", 1] == 0
    errors = []
    for (fund, month, span), estimate in got.items():
        last = int(month[:4]) * 12 + int(month[5:])
        true = len({r[0] for r in rows if r[1] == fund and r[2] and last - span < r[2].year * 12 + r[2].month <= last})
        errors.append(abs(estimate - true) / true if true else estimate)
    assert max(errors) < 0.1 and np.mean(errors) < 0.02
    week = {r.amfi_code: r.investors for r in investors_between(summaries, "2024-02-10", "2024-02-15").collect()}
    true = len({r[0] for r in rows if r[1] == 0 and r[2] and r[2] in (START + dt.timedelta(days=40), START + dt.timedelta(days=45))})
    assert week[0] == pytest.approx(true, rel=0.05) and 7 not in week


def test_growth_of_one_fund(spark):
    nav = spark.createDataFrame([(1, START + dt.timedelta(days=k), 10.0 if k < 31 else 12.0) for k in range(70)], "amfi_code long, date date, nav double")
    rows = [("A", 1, dt.date(2024, 1, 5), "SIP", 100.0), ("B", 1, dt.date(2024, 1, 5), "SIP", 100.0), ("A", 1, dt.date(2024, 3, 1), "Redemption", 60.0),
            ("A", 1, dt.date(2025, 1, 1), "SIP", 5.0), ("A", 1, None, "SIP", 5.0), ("A", 1, dt.date(2024, 1, 6), "Switch", 5.0)]
    got = asset_growth_sources(spark.createDataFrame(rows, TX), nav).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("2024-01", 0, 200, 0, 0, 200), ("2024-02", 200, 0, 0, 40, 240), ("2024-03", 240, 0, 60, 0, 180)]


def test_limits_use_earlier_returns_only(spark):
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.01, 300).round(3)
    rows = [(1, START + dt.timedelta(days=k), float(r)) for k, r in enumerate(returns)] + [(2, START, 0.1), (1, START - dt.timedelta(days=1), None)]
    funds = spark.createDataFrame([(1, "one"), (2, "two")], "amfi_code long, scheme_name string")
    got = tail_risk_backtest(spark.createDataFrame(rows, "amfi_code long, date date, daily_return double"), funds).collect()
    excess = [(k, returns[k] - np.quantile(returns[:k], 0.05)) for k in range(250, 300)]
    broken = [(k, e) for k, e in excess if e < -1e-12]
    assert len(got) == 1 and (got[0].test_days, got[0].breaches, got[0].breach_share) == (50, len(broken), len(broken) / 50)
    assert got[0].last_breach == START + dt.timedelta(days=broken[-1][0]) and got[0].worst_excess == pytest.approx(min(e for _, e in broken))


@pytest.mark.parametrize("name", ["asset_growth_sources", "tail_risk_backtest"])
def test_query_equals_its_statement(spark, duck, small_dir, name):
    assert diff(getattr(analytics, name)(spark, small_dir).toPandas(), duck.execute(result_statements()[name]).df()) is None
