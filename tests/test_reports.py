"""Reports and dashboard datasets on small made-up tables, and their result statements."""

import datetime as dt

import pytest

from compare import diff
from fundspark.operators import dashboard, reports
from fundspark.sources.payloads import flatten_nav_payloads, latest_payload_nav

D = dt.date


def test_sip_yoy_growth_needs_the_same_month_a_year_earlier(spark):
    sip = spark.createDataFrame(
        [("2023-01", 100.0, 1.0), ("2024-01", 120.0, 20.0), ("2024-02", 130.0, None)],
        "month string, sip_inflow_crore double, yoy_growth_pct double",
    )
    out = reports.sip_yoy_growth(sip).collect()
    assert [(r.current_month, r.calculated_yoy_growth_pct) for r in out] == [("2024-01", 20.0)]


def test_sip_vs_index_as_of(spark):
    sip = spark.createDataFrame([("2024-01", 1.0), ("2024-02", 2.0), ("2024-03", 3.0)], "month string, sip_inflow_crore double")
    sampled = spark.createDataFrame([(D(2024, 2, 5), 50.0), (D(2024, 2, 20), 55.0)], "date date, value double")
    out = {r.month: r.index_value for r in dashboard.sip_vs_index(sip, sampled).collect()}
    assert out == {"2024-01": None, "2024-02": 55.0, "2024-03": 55.0}


def test_transaction_type_split_always_three_rows(spark):
    tx = spark.createDataFrame([("SIP", 10.0), ("Switch", 5.0)], "transaction_type string, amount_inr double")
    out = {r.transaction_type: (r.transaction_count, r.total_amount, r.share_pct) for r in dashboard.transaction_type_split(tx).collect()}
    assert out == {"SIP": (1, 10.0, 100.0), "Lumpsum": (0, 0.0, 0.0), "Redemption": (0, 0.0, 0.0)}


def test_short_names(spark):
    funds = spark.createDataFrame(
        [(1, "Alpha Growth Plan - Regular - Growth", "Alpha Mutual Fund MF"), (2, "A Very Long Scheme Name Beyond Width", "Beta MF")],
        "amfi_code long, scheme_name string, fund_house string",
    )
    out = {r.amfi_code: (r.short_name, r.short_house) for r in dashboard.fund_short_names(funds).collect()}
    assert out[1] == ("Alpha Growth", "Alpha")
    assert out[2] == ("A Very Long Scheme Name B…", "Beta")


def test_payloads_failed_and_na(spark):
    ts = dt.datetime(2025, 1, 1)
    bodies = [
        (1, ts, '{"meta": {"scheme_name": "S1"}, "data": [], "status": "SUCCESS"}'),
        (2, ts, '{"meta": {"scheme_name": "S2"}, "data": [{"date": "01-01-2025", "nav": "1'),  # cut off on purpose
        (3, ts, '{"meta": {"scheme_name": "S3"}, "data": [{"date": "02-01-2025", "nav": "N.A."}, {"date": "01-01-2025", "nav": "10.5"}]}'),
        (3, ts - dt.timedelta(days=7), '{"meta": {"scheme_name": "S3"}, "data": [{"date": "31-12-2024", "nav": "9"}]}'),
    ]
    raw = spark.createDataFrame(bodies, "amfi_code long, fetched_at timestamp, body string")
    flat = flatten_nav_payloads(raw).collect()
    status = {(r.amfi_code, r.status) for r in flat}
    assert (1, "failed") in status and (2, "failed") in status
    names = {r.amfi_code: r.scheme_name for r in flat if r.status == "failed"}
    assert names == {1: "S1", 2: None}
    ok3 = sorted((r.date, r.nav) for r in flat if r.amfi_code == 3 and r.fetched_at == ts)
    assert ok3 == [(D(2025, 1, 1), 10.5), (D(2025, 1, 2), None)]
    latest = sorted((r.amfi_code, r.date) for r in latest_payload_nav(flatten_nav_payloads(raw)).collect())
    assert latest == [(3, D(2025, 1, 1)), (3, D(2025, 1, 2))]


def _checked_names():
    from fundspark.plans.result_sql import result_statements

    return sorted(n for n in result_statements() if not n.startswith(("clean_", "stream_")) and n != "build_date_dimension")


CHECKED = _checked_names()


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_result_statement(spark, small_dir, duck, name):
    from fundspark.plans import analytics, ingest, reporting
    from fundspark.plans.result_sql import result_statements

    job = next(getattr(m, name) for m in (ingest, analytics, reporting) if hasattr(m, name))
    actual = job(spark, small_dir).toPandas()
    expected = duck.execute(result_statements()[name]).df()
    assert list(actual.columns) == list(expected.columns) or set(expected.columns) <= set(actual.columns)
    assert diff(actual, expected) is None


def test_export_dashboard_writes_every_dataset(spark, small_dir, out_dir):
    import glob
    import os

    from fundspark.plans import reporting

    out = {r.dataset: r for r in reporting.export_dashboard(spark, small_dir, out_dir).collect()}
    assert list(out) == list(reporting.DASHBOARD_DATASETS)
    for name, r in out.items():
        assert spark.read.json(r.path).count() == r.rows, name
    lines = [line for f in glob.glob(os.path.join(out["category_inflows"].path, "*.json")) for line in open(f)]
    assert any(":null" in line for line in lines)  # absent cells are written, not dropped


def test_null_non_finite(spark):
    from fundspark.plans import reporting

    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (float("inf"), "c"), (float("-inf"), None)], "x double, s string")
    got = [(r.x, r.s) for r in reporting.null_non_finite(df).orderBy("s").collect()]
    assert sorted(got, key=str) == sorted([(None, None), (1.0, "a"), (None, "b"), (None, "c")], key=str)
