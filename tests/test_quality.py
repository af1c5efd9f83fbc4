"""Data-quality checks on small hand-built tables (all rows are made up for the tests)."""

import datetime as dt

from fundspark.operators import quality

D = dt.date


def test_constraint_violations_counts_every_rule(spark):
    funds = spark.createDataFrame(
        [(1, "H", "A", "Eq", "Large", "Direct"), (1, "H", "A2", "Eq", "Large", "Direct"), (2, None, "B", "Eq", None, "Direct")],
        "amfi_code long, fund_house string, scheme_name string, category string, sub_category string, plan string",
    )
    nav = spark.createDataFrame(
        [(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 1), 11.0), (1, D(2024, 1, 1), 12.0), (2, D(2024, 1, 2), None)],
        "amfi_code long, date date, nav double",
    )
    tx = spark.createDataFrame(
        [
            ("I1", D(2024, 1, 1), 1, "SIP", 5.0, "Verified"),
            ("I2", None, 1, " Switch ", 5.0, "Not verified"),
            (None, D(2024, 1, 1), 1, "Redemption", 5.0, None),
        ],
        "investor_id string, transaction_date date, amfi_code long, transaction_type string, amount_inr double, kyc_status string",
    )
    perf = spark.createDataFrame([(1, 0), (2, 2), (3, None)], "amfi_code long, anomaly_flag int")
    sip = spark.createDataFrame([("2024-01",), ("2024-01",), ("2024-02",)], "month string")
    folios = spark.createDataFrame([("2024-01",)], "month string")
    tables = {"funds": funds, "nav": nav, "transactions": tx, "performance": perf, "sip_inflows": sip, "folio_counts": folios}
    got = {(r.table_name, r.rule): r.violations for r in quality.constraint_violations(tables).collect()}
    expected = {("funds", "pk"): 2, ("nav", "pk"): 3, ("performance", "pk"): 0, ("sip_inflows", "pk"): 2,
                ("folio_counts", "pk"): 0}
    expected.update({("funds", f"not_null:{c}"): 0 for c in quality.NOT_NULL["funds"]})
    expected.update({("funds", "not_null:fund_house"): 1, ("funds", "not_null:sub_category"): 1})
    expected.update({("nav", "not_null:date"): 0, ("nav", "not_null:nav"): 1})
    expected.update({("transactions", f"not_null:{c}"): 0 for c in quality.NOT_NULL["transactions"]})
    expected.update({("transactions", "not_null:investor_id"): 1, ("transactions", "not_null:transaction_date"): 1})
    expected.update({("transactions", "check:transaction_type"): 1, ("transactions", "check:kyc_status"): 1,
                     ("performance", "check:anomaly_flag"): 1})
    assert got == expected
