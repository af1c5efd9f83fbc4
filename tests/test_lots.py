import datetime as dt
import random
from collections import defaultdict

import pytest
from compare import diff
from pyspark.sql import functions as F

from fundspark.functions import ordering
from fundspark.operators.lots import realised_gains
from fundspark.plans import analytics
from fundspark.plans.result_sql import result_statements

DAY = dt.date(2024, 1, 1)
TX = "investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr double"


def match(rows, prices):
    """First in, first out, one investor and fund at a time."""
    days = defaultdict(lambda: [0.0, 0.0])
    for investor, fund, date, kind, amount in rows:
        if kind in ("SIP", "Lumpsum", "Redemption") and (fund, date) in prices:
            days[investor, fund, date][kind == "Redemption"] += amount
    queues, out = defaultdict(list), set()
    for (investor, fund, date), (bought, sold) in sorted(days.items()):
        nav, queue = prices[fund, date], queues[investor, fund]
        queue.append([date, nav, round(bought / nav * 1e4)])
        left = round(sold / nav * 1e4)
        for lot in queue:
            taken = min(left, lot[2])
            if taken:
                out.add((investor, fund, date, lot[0], taken, round(taken * (nav - lot[1]) / 1e4, 6)))
            lot[2] -= taken
            left -= taken
        if left:
            out.add((investor, fund, date, None, left, None))
    return out


def test_gains_equal_matching_one_by_one(spark):
    random.seed(8)
    prices = {(fund, DAY + dt.timedelta(days=k)): float(random.randrange(8, 16)) for fund in (1, 2) for k in range(60) if k != 30}
    rows = [
        (f"INV{random.randrange(6)}", random.choice([1, 2, 3]), DAY + dt.timedelta(days=random.randrange(62)),
         random.choice(["SIP", "Lumpsum", "Redemption", "Redemption", "Switch"]), random.choice([100.0, 250.0, 1000.0, 0.0001]))
        for _ in range(600)
    ]
    rows += [rows[0], rows[0], ("INV0", 1, None, "SIP", 100.0)]
    tx = spark.createDataFrame(rows, TX)
    nav = spark.createDataFrame([(*key, price) for key, price in prices.items()], "amfi_code long, date date, nav double")
    got = realised_gains(tx, nav).collect()
    found = {(r.investor_id, r.amfi_code, r.redeemed_on, r.bought_on, round(r.units * 1e4), None if r.gain_inr is None else round(r.gain_inr, 6)) for r in got}
    assert len(found) == len(got) and found == match([r for r in rows if r[2]], prices)


def test_later_purchases_never_cover_earlier_sales(spark):
    def day(k):
        return DAY + dt.timedelta(days=k)

    rows = [("A", 1, day(0), "Redemption", 50.0), ("A", 1, day(1), "SIP", 100.0), ("A", 1, day(2), "Redemption", 30.0),
            ("A", 1, day(2), "Lumpsum", 10.0), ("A", 1, day(3), "Redemption", 100.0), ("A", 1, day(4), "SIP", 500.0)]
    nav = spark.createDataFrame([(1, day(k), 10.0) for k in range(5)], "amfi_code long, date date, nav double")
    got = realised_gains(spark.createDataFrame(rows, TX), nav).collect()
    assert {(r.redeemed_on, r.bought_on, r.units) for r in got} == {
        (day(0), None, 5.0), (day(2), day(1), 3.0), (day(3), day(1), 7.0), (day(3), day(2), 1.0), (day(3), None, 2.0)}


@pytest.mark.parametrize("name", ["realised_gains"])
def test_query_equals_its_statement(spark, duck, small_dir, name):
    assert diff(getattr(analytics, name)(spark, small_dir).toPandas(), duck.execute(result_statements()[name]).df()) is None


def test_more_transactions_are_matched_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 40)
    rows = [(f"INV{k}", 1, DAY + dt.timedelta(days=d), kind, 100.0) for k in range(400) for d, kind in ((0, "SIP"), (1, "Redemption"))]
    nav = spark.createDataFrame([(1, DAY + dt.timedelta(days=d), 10.0 + d) for d in range(2)], "amfi_code long, date date, nav double")
    gains = realised_gains(spark.createDataFrame(rows, TX), nav)
    tasks = gains.select(F.spark_partition_id().alias("task"), "investor_id", "gain_inr").collect()
    assert len(tasks) == 400 and len({r.task for r in tasks}) > 15
    assert {round(r.gain_inr, 3) for r in tasks} == {9.091}
