"""Cleaning rules on small hand-built feeds (all rows are made up for the tests)."""

import contextlib
import datetime as dt
import io

from pyspark.sql import Row

from fundspark.operators import cleaning

D = dt.date
TS = dt.datetime


def test_fill_carries_friday_over_weekend(spark):
    raw = spark.createDataFrame(
        [(1, D(2024, 5, 10), 10.0, TS(2024, 5, 10, 18)), (1, D(2024, 5, 13), 11.0, TS(2024, 5, 13, 18))],
        "amfi_code long, date date, nav double, received_at timestamp",
    )
    out = sorted(cleaning.clean_nav_history(raw).collect(), key=lambda r: r.date)
    assert [(r.date, r.nav) for r in out] == [
        (D(2024, 5, 10), 10.0), (D(2024, 5, 11), 10.0), (D(2024, 5, 12), 10.0), (D(2024, 5, 13), 11.0)
    ]


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_nav_copies_are_reduced_before_any_shuffle(spark):
    raw = spark.createDataFrame(
        [(1, D(2024, 1, 1), 10.0, TS(2024, 1, 1, 1))] * 5 + [(1, D(2024, 1, 3), 11.0, TS(2024, 1, 3, 1))],
        "amfi_code long, date date, nav double, received_at timestamp",
    )
    plan = _physical_plan(cleaning.clean_nav_history(raw))
    lines = [line for line in plan.splitlines() if line.strip()]
    last_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    # The node printed right under the lowest exchange is the map-side (partial) aggregation.
    assert any("Aggregate" in line for line in lines[last_exchange + 1:])
    assert "hashpartitioning(amfi_code" in lines[last_exchange] and "date" in lines[last_exchange]


def test_first_received_invalid_row_removes_the_day(spark):
    raw = spark.createDataFrame(
        [
            (1, D(2024, 1, 1), 10.0, TS(2024, 1, 1, 9)),
            (1, D(2024, 1, 2), -1.0, TS(2024, 1, 2, 9)),
            (1, D(2024, 1, 2), 12.0, TS(2024, 1, 5, 9)),  # later correction, never used
            (1, D(2024, 1, 3), 13.0, TS(2024, 1, 3, 9)),
            (1, D(2024, 1, 3), 13.0, TS(2024, 1, 3, 9)),  # exact repeat
            (2, D(2024, 1, 1), None, TS(2024, 1, 1, 9)),  # a fund with only a null price
        ],
        "amfi_code long, date date, nav double, received_at timestamp",
    )
    out = sorted((r.amfi_code, r.date, r.nav) for r in cleaning.clean_nav_history(raw).collect())
    assert out == [(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 2), 10.0), (1, D(2024, 1, 3), 13.0)]
    counts = cleaning.nav_cleaning_counts(raw).first()
    assert (counts.raw_rows, counts.duplicate_rows_dropped, counts.invalid_rows_dropped) == (6, 2, 2)


def test_fill_is_idempotent(spark):
    raw = spark.createDataFrame(
        [(1, D(2024, 1, 1), 1.0, TS(2024, 1, 1)), (1, D(2024, 1, 9), 2.0, TS(2024, 1, 9))],
        "amfi_code long, date date, nav double, received_at timestamp",
    )
    once = cleaning.clean_nav_history(raw)
    twice = cleaning.clean_nav_history(once.withColumn("received_at", once.date.cast("timestamp")))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_transaction_labels_and_ids(spark):
    raw = spark.createDataFrame(
        [
            ("INV1", "2024-01-05", 1, " sip ", 100.0, " not VERIFIED ", TS(2024, 1, 5, 3)),
            ("INV1", "2023-02-29", 1, "LUMPSUM", 50.0, "verified ", TS(2024, 1, 5, 1)),
            ("INV2", "N/A", 1, " Switch ", 70.0, None, TS(2024, 1, 5, 2)),
            ("INV2", "2024-01-07", 1, "Redemption", 0.0, "Pending", TS(2024, 1, 5, 4)),
            ("INV2", "2024-01-07", 1, "Redemption", None, "Pending", TS(2024, 1, 5, 5)),
        ],
        "investor_id string, transaction_date string, amfi_code long, transaction_type string, "
        "amount_inr double, kyc_status string, received_at timestamp",
    )
    for c in ("state", "city", "city_tier", "age_group", "gender", "payment_mode"):
        raw = raw.withColumn(c, raw.investor_id.substr(1, 0))
    raw = raw.withColumn("annual_income_lakh", raw.amount_inr)
    out = sorted(cleaning.clean_investor_transactions(raw).collect(), key=lambda r: r.transaction_id)
    assert [r.transaction_id for r in out] == [1, 2, 3]
    assert [r.transaction_type for r in out] == ["Lumpsum", " Switch ", "SIP"]
    assert [r.kyc_status for r in out] == ["Verified", None, "Not verified"]
    assert [r.transaction_date for r in out] == [None, None, D(2024, 1, 5)]


def test_transaction_ids_with_one_hot_arrival_time(spark):
    bulk = TS(2024, 3, 1, 9)
    rows = [("INV%d" % (i % 7), "2024-03-01", 1, "SIP", 10.0 + i % 3, "Verified", bulk) for i in range(2000)]
    rows += [("INVX", "2024-03-01", 1, "SIP", 5.0, "Verified", bulk)] * 300  # exact repeats
    rows += [("INVY", "2024-02-01", 2, "SIP", 5.0, "Verified", TS(2024, 2, 1) + dt.timedelta(minutes=i)) for i in range(500)]
    rows += [("INVZ", "2024-04-01", 2, "SIP", 5.0, "Verified", TS(2024, 4, 1) + dt.timedelta(minutes=i)) for i in range(500)]
    raw = spark.createDataFrame(
        rows,
        "investor_id string, transaction_date string, amfi_code long, transaction_type string, "
        "amount_inr double, kyc_status string, received_at timestamp",
    ).repartition(4)
    for c in ("state", "city", "city_tier", "age_group", "gender", "payment_mode"):
        raw = raw.withColumn(c, raw.investor_id.substr(1, 0))
    raw = raw.withColumn("annual_income_lakh", raw.amount_inr)
    out = cleaning.clean_investor_transactions(raw).select("transaction_id", "investor_id", "transaction_date").collect()
    ids = sorted(r.transaction_id for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = {r.transaction_id: r for r in out}
    # Earlier arrivals get smaller ids: February rows, then the bulk load, then April rows.
    assert {by_id[i].investor_id for i in range(1, 501)} == {"INVY"}
    assert {by_id[i].investor_id for i in range(2801, 3301)} == {"INVZ"}
    assert sum(by_id[i].investor_id == "INVX" for i in range(501, 2801)) == 300


def test_performance_flags(spark):
    rows = [
        Row(r1="100", r3="-50", r5="10", b="x", exp=0.1),
        Row(r1="100.01", r3="5", r5="5", b="1", exp=2.5),
        Row(r1="abc", r3="5", r5="5", b="1", exp=2.51),
        Row(r1=" 7 ", r3="5", r5="N.A.", b="1", exp=None),
    ]
    raw = spark.createDataFrame(
        [(i, "n", "h", "c", "p", r.r1, r.r3, r.r5, r.b, None, None, None, None, None, None, None, r.exp, None, None)
         for i, r in enumerate(rows)],
        "amfi_code long, scheme_name string, fund_house string, category string, plan string, return_1yr_pct string, "
        "return_3yr_pct string, return_5yr_pct string, benchmark_3yr_pct string, alpha double, beta double, "
        "sharpe_ratio double, sortino_ratio double, std_dev_ann_pct double, max_drawdown_pct double, aum_crore double, "
        "expense_ratio_pct double, morningstar_rating int, risk_grade string",
    )
    out = sorted(cleaning.clean_scheme_performance(raw).collect(), key=lambda r: r.amfi_code)
    assert [r.anomaly_flag for r in out] == [0, 1, 1, 1]
    assert [r.expense_ratio_valid for r in out] == [1, 1, 0, 0]
    assert out[3].return_1yr_pct == 7.0 and out[0].benchmark_3yr_pct is None


def test_trim_and_dedupe_is_idempotent_and_padding_free(spark):
    raw = spark.createDataFrame(
        [(" 2024-01 ", " Liquid ", 5.0), ("2024-01", "Liquid", 5.0), ("2024-13", "Liquid", 1.0), ("", "  ", None)],
        "month string, category string, net_inflow_crore double",
    )
    once = cleaning.trim_and_dedupe(raw)
    rows = {(r.month, r.category, r.net_inflow_crore) for r in once.collect()}
    assert rows == {("2024-01", "Liquid", 5.0), (None, "Liquid", 1.0), (None, None, None)}
    assert once.count() == 3
    assert sorted(cleaning.trim_and_dedupe(once).collect(), key=str) == sorted(once.collect(), key=str)


def test_cleaning_matches_result_statements(spark, small_dir, duck):
    from compare import diff
    from fundspark.plans import ingest
    from fundspark.plans.result_sql import result_statements

    sql = result_statements()
    for name in ("clean_nav_history", "clean_scheme_performance", "clean_fund_master", "clean_portfolio_holdings",
                 "clean_house_aum", "clean_sip_inflows", "clean_category_inflows", "clean_folio_counts",
                 "clean_benchmark_closes", "build_date_dimension"):
        job = getattr(ingest, name)
        actual = job(spark, small_dir).toPandas()
        expected = duck.execute(sql[name]).df()
        assert diff(actual, expected) is None, name
