"""Dated deliveries on small made-up rows."""

import datetime as dt

import pytest

from fundspark.plans import deliveries

D, T = dt.date, dt.datetime
NAV = "amfi_code long, date date, nav double, received_at timestamp"


def orders(spark, amounts, day):
    rows = [("a", "2024-01-05", 1, " sip ", a, "S", "C", "T30", "18-25", "Male", 1.0, "UPI", "verified", day) for a in amounts]
    return spark.createDataFrame(rows, (
        "investor_id string, transaction_date string, amfi_code long, transaction_type string, amount_inr double, state string, "
        "city string, city_tier string, age_group string, gender string, annual_income_lakh double, payment_mode string, "
        "kyc_status string, received_at timestamp"))


def prices(tables):
    return {(r.date.day, r.nav) for r in tables.nav().collect()}


def test_late_prices_repeats_and_a_stop(spark, out_dir, monkeypatch):
    january, february = T(2024, 1, 9), T(2024, 2, 9)
    first = ("2024-01", spark.createDataFrame(
        [(1, D(2024, 1, 1), 10.0, january), (1, D(2024, 1, 1), 10.0, january), (1, D(2024, 1, 4), 40.0, january),
         (1, D(2024, 1, 5), None, january)], NAV), orders(spark, [5.0, 5.0, -1.0, None], january))
    # A late price for the 2nd, and corrections that come too late for the 4th and the 5th.
    second = ("2024-02", spark.createDataFrame(
        [(1, D(2024, 1, 2), 20.0, february), (1, D(2024, 1, 4), 99.0, february), (1, D(2024, 1, 5), 50.0, february)], NAV),
        orders(spark, [7.0], february))
    empty = ("2024-03", spark.createDataFrame([], NAV), orders(spark, [5.0], january).limit(0))

    deliveries.load_deliveries(spark, [first], out_dir)
    tables = deliveries.DeliveredTables(spark, out_dir)
    assert prices(tables) == {(1, 10.0), (2, 10.0), (3, 10.0), (4, 40.0)}

    # The second delivery stops after its NAV rows are written.
    with monkeypatch.context() as stopped:
        stopped.setattr(deliveries.DeliveredTables, "_add_transactions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.load_deliveries(spark, [first, second], out_dir)
    assert prices(deliveries.DeliveredTables(spark, out_dir)) == {(1, 10.0), (2, 10.0), (3, 10.0), (4, 40.0)}

    for _ in range(2):
        counts = deliveries.load_deliveries(spark, [first, second, empty], out_dir)
        assert sorted(tuple(r) for r in counts.collect()) == [
            ("2024-01", 4, 2, 4, 2), ("2024-02", 3, 1, 1, 1), ("2024-03", 0, 0, 0, 0)]
        tables = deliveries.DeliveredTables(spark, out_dir)
        assert prices(tables) == {(1, 10.0), (2, 20.0), (3, 20.0), (4, 40.0)}
        rows = tables.transactions().collect()
        assert sorted(r.amount_inr for r in rows) == [5.0, 5.0, 7.0] and len({r.transaction_id for r in rows}) == 3
