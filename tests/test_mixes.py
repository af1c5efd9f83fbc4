import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from fundspark.operators import mixes
from fundspark.operators.mixes import fund_index_mix, lowest_risk_portfolio, nearest_mix

START = dt.date(2023, 1, 1)
NAV = "amfi_code long, date date, nav double"
FUNDS = "amfi_code long, scheme_name string, risk_category string"


def smallest(points):
    """Squared length of the nearest mix, by trying every set of points."""
    best = np.inf
    for size in range(1, len(points) + 1):
        for held in combinations(range(len(points)), size):
            own = points[list(held)]
            bordered = np.block([[np.zeros((1, 1)), np.ones((1, size))], [np.ones((size, 1)), own @ own.T]])
            weights = np.linalg.lstsq(bordered, np.eye(size + 1)[0], rcond=None)[0][1:]
            if weights.min() >= -1e-12 and abs(weights.sum() - 1) < 1e-9:
                best = min(best, ((weights @ own) ** 2).sum())
    return best


@pytest.mark.parametrize("shape", [(1, 4), (6, 3), (7, 40), (5, 1), (8, 8)])
def test_nearest_mix_equals_trying_every_set(shape):
    rng = np.random.default_rng(shape[0])
    for _ in range(40):
        points = rng.normal(size=shape) + rng.choice([0, 1.5])
        points = np.vstack([points, points[:1], points[:1] * 2])
        weights = nearest_mix(points @ points.T)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert ((weights @ points) ** 2).sum() <= smallest(points) * (1 + 1e-7) + 1e-12
    assert nearest_mix(np.zeros((3, 3))).sum() == 1


def series(code, changes, value=100.0):
    rows = [(code, START, value)]
    for k, change in enumerate(changes, 1):
        value *= 1 + float(change)
        rows.append((code, START + dt.timedelta(days=k), value))
    return rows


def test_a_known_mix_of_indices_is_found(spark):
    rng = np.random.default_rng(4)
    changes = rng.normal(0, 0.01, (3, 80))
    closes = [(d, f"I{k}", v) for k in range(3) for _, d, v in series(k, changes[k])]
    closes += [closes[3], (closes[5][0], "I0", 0.5), (None, "I1", 1.0)]  # a repeated row, a smaller second close, no date
    nav = series(1, 0.25 * changes[0] + 0.75 * changes[2]) + series(2, changes[1][:29]) + series(3, changes[1]) + series(4, changes[1] * 3)
    funds = [(1, "mixed", "Low"), (2, "young", "Low"), (4, "wild", None)]
    got = fund_index_mix(spark.createDataFrame(nav, NAV), spark.createDataFrame(funds, FUNDS), spark.createDataFrame(closes, "date date, index_name string, close_value double"))
    rows = {(r.amfi_code, r.index_name): r for r in got.collect()}
    assert {code for code, _ in rows} == {1, 4} and len(rows) == 6
    assert [rows[1, f"I{k}"].weight for k in range(3)] == pytest.approx([0.25, 0, 0.75], abs=1e-6)
    assert rows[1, "I0"].tracking_gap == pytest.approx(0, abs=1e-6) and rows[1, "I0"].days == 80
    points = changes - 3 * changes[1]
    assert rows[4, "I0"].tracking_gap == pytest.approx(np.sqrt(smallest(points) / 80 * 252), rel=1e-6)


def test_steadiest_portfolio_equals_trying_every_set(spark):
    rng = np.random.default_rng(9)
    days = (dt.date(2026, 1, 1) - START).days
    common = rng.normal(0, 0.01, days)
    changes = {k: common * rng.uniform(0, 2) + rng.normal(0, 0.01, days) for k in range(1, 13)}
    nav = [row for k, own in changes.items() for row in series(k, own[: days - 1] if k == 12 else own)]
    funds = [(k, f"fund {k}", "Low" if k < 8 else "High" if k > 10 else "Moderate") for k in changes] + [(99, "no prices", "Low")]
    got = lowest_risk_portfolio(spark.createDataFrame(nav, NAV), spark.createDataFrame(funds, FUNDS)).collect()
    assert sorted((r.appetite, r.amfi_code) for r in got) == sorted(
        [("low", k) for k in range(1, 8)] + [("moderate", k) for k in range(8, 11)] + [("high", 11)])
    for appetite in ("low", "moderate", "high"):
        rows = [r for r in got if r.appetite == appetite]
        returns = np.array([changes[r.amfi_code] for r in rows])
        best = np.sqrt(smallest(returns - returns.mean(axis=1, keepdims=True)) / (days - 1) * 252)
        spread = np.std([r.weight for r in rows] @ returns, ddof=1) * np.sqrt(252)
        assert sum(r.weight for r in rows) == pytest.approx(1, abs=1e-9)
        assert rows[0].portfolio_volatility == pytest.approx(spread, rel=1e-9) and spread <= best * 1.001


def test_a_search_goes_on_from_the_mix_so_far(monkeypatch):
    """With every look at the funds the search takes in newcomers only, not all that it held before."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(260, 300)) + 0.5 * rng.normal(size=300)
    products = points @ points.T
    before = nearest_mix(products[:240, :240])
    solved = []
    monkeypatch.setattr(mixes, "_nearest_balance", lambda own, solve=mixes._nearest_balance: solved.append(len(own)) or solve(own))
    weights = nearest_mix(products, np.append(before, np.zeros(20)))
    assert 0 < len(solved) <= 60
    assert weights @ products @ weights == pytest.approx((whole := nearest_mix(products)) @ products @ whole, rel=1e-8)
