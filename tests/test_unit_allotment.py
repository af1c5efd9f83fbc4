import datetime as dt
import random

import pytest
from compare import diff

from fundspark.operators.cleaning import clean_nav_history, standardise_transactions
from fundspark.streaming.allotment import stream_unit_allotment

START = dt.date(2024, 1, 1)
TX = """investor_id string, transaction_date string, amfi_code long, transaction_type string, amount_inr double, state string, city string,
city_tier string, age_group string, gender string, annual_income_lakh double, payment_mode string, kyc_status string, received_at timestamp"""
NAV = "amfi_code long, date date, nav double, received_at timestamp"


def order(day, fund=1, investor="A", kind="SIP", amount=100.0):
    date = day if day is None else str(START + dt.timedelta(days=day))
    return (investor, date, fund, kind, amount, *[None] * 8, dt.datetime(2024, 6, 1))


def price(day, nav, hour=0, fund=1):
    return (fund, START + dt.timedelta(days=day), nav, dt.datetime(2024, 6, 1) + dt.timedelta(hours=hour))


def land(spark, source, orders=(), prices=()):
    for table, rows, schema in (("investor_transactions", orders, TX), ("nav_history", prices, NAV)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")


def navs(table):
    return sorted(((r.transaction_date and (r.transaction_date - START).days, r.nav) for r in table.collect()), key=str)


def test_orders_wait_for_prices_and_follow_late_ones(spark, out_dir):
    source, out = f"{out_dir}/source", f"{out_dir}/out"
    land(spark, source, [order(3), order(3), order(7), order(None), order(3, kind="Switch")])
    assert navs(stream_unit_allotment(spark, source, out)) == [(3, None), (3, None), (7, None), (None, None)]
    land(spark, source, prices=[price(0, 10.0, 5)])
    assert navs(stream_unit_allotment(spark, source, out)) == [(3, None), (3, None), (7, None), (None, None)]
    # The next price closes the gap, a late one changes the days after it, and an earlier-received one replaces it.
    land(spark, source, prices=[price(8, 12.0, 5)])
    assert navs(stream_unit_allotment(spark, source, out)) == [(3, 10.0), (3, 10.0), (7, 10.0), (None, None)]
    land(spark, source, prices=[price(5, 20.0, 5)])
    assert navs(stream_unit_allotment(spark, source, out)) == [(3, 10.0), (3, 10.0), (7, 20.0), (None, None)]
    land(spark, source, [order(8)], [price(5, None, 4), price(8, -1.0, 4), price(7, 25.0, 5)])
    assert navs(stream_unit_allotment(spark, source, out)) == [(3, 10.0), (3, 10.0), (7, 25.0), (8, None), (None, None)]


@pytest.mark.parametrize("files_per_batch", [1, 2, 10])
def test_the_end_result_equals_the_batch_join(spark, out_dir, files_per_batch):
    random.seed(files_per_batch)
    orders = [order(random.randrange(60), random.randrange(4), f"INV{k % 7}", random.choice([" sip", "Redemption"]), float(k)) for k in range(200)]
    prices = [price(random.randrange(55), random.choice([None, 0.0, *map(float, range(5, 20))]), random.randrange(9), random.randrange(1, 5)) for _ in range(120)]
    source, out = f"{out_dir}/source", f"{out_dir}/out"
    for part in range(4):
        land(spark, source, orders[part::4], prices[part::4])
        if part == 1:
            stream_unit_allotment(spark, source, out, files_per_batch=files_per_batch)
    got = stream_unit_allotment(spark, source, out, files_per_batch=files_per_batch)
    tx, nav = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("investor_transactions", "nav_history"))
    daily = clean_nav_history(nav).withColumnRenamed("date", "transaction_date")
    expected = standardise_transactions(tx).join(daily, ["amfi_code", "transaction_date"], "left").selectExpr(
        "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr", "nav", "amount_inr / nav AS units")
    assert diff(got.toPandas(), expected.toPandas()) is None
