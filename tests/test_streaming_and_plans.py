"""Streaming ingest against the batch cleaning, restart safety, and plan shapes."""

import os

import pytest
from compare import diff
from pyspark.sql import functions as F

from fundspark.operators import cleaning, returns, risk
from fundspark.plans import analytics, ingest
from fundspark.plans.outputs import current_version
from fundspark.plans.tables import FundTables


def test_warehouse_load_counts_and_rerun(spark, small_dir, out_dir):
    out = ingest.load_fund_warehouse(spark, small_dir, out_dir).toPandas()
    assert len(out) == 11 and (out.source_rows == out.loaded_rows).all()
    rec = ingest.reconcile_row_counts(spark, small_dir, out_dir).toPandas()
    assert len(rec) == 10 and rec.matches.all()
    again = ingest.load_fund_warehouse(spark, small_dir, out_dir).toPandas()
    assert sorted(again.loaded_rows) == sorted(out.loaded_rows)


def test_no_python_evaluation_in_plans(spark, small_dir):
    for df in (analytics.FundMetrics(spark, small_dir).scorecard(), FundTables(spark, small_dir).transactions_with_ids):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_change_under_repartition(spark, small_dir):
    t = FundTables(spark, small_dir)
    from fundspark.operators import reports

    a = reports.transactions_by_state(t.transactions).toPandas()
    b = reports.transactions_by_state(t.transactions.repartition(13)).toPandas()
    assert diff(a, b) is None


def test_csv_round_trip(spark, small_dir, out_dir):
    from fundspark.sources.feeds import read_csv_feed, write_csv

    funds = FundTables(spark, small_dir).funds
    write_csv(funds, f"{out_dir}/funds_csv")
    back = read_csv_feed(spark, f"{out_dir}/funds_csv", funds.schema)
    assert diff(back.toPandas(), funds.toPandas()) is None


def test_open_warehouse_with_bound_parameters(spark, small_dir, out_dir):
    ingest.load_fund_warehouse(spark, small_dir, out_dir)
    folder = ingest.current_load(spark, out_dir)
    ingest.open_warehouse(spark, folder)
    low = spark.sql("SELECT count(*) AS n FROM dim_fund WHERE risk_category = :risk", args={"risk": "Low"}).first().n
    assert low == FundTables(spark, small_dir).funds.where("risk_category = 'Low'").count()


def _as_folder(spark, small_dir, out_dir, table, parts=3):
    """A source folder whose ``table`` is a folder of part files."""
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    rows.repartition(parts).write.parquet(f"{out_dir}/source/{table}.parquet")
    return f"{out_dir}/source", rows


def test_earlier_results_stay_readable(spark, small_dir, out_dir):
    first = ingest.clean_nav_history(spark, small_dir, out_dir)
    ingest.clean_nav_history(spark, small_dir, out_dir)
    assert first.count() > 0


def test_unreadable_landed_table_stops_the_refresh(spark, small_dir, out_dir):
    ingest.refresh_nav_from_payloads(spark, small_dir, out_dir)
    landed = current_version(spark, f"{out_dir}/landed/payload_nav")
    for name in os.listdir(landed):
        if name.endswith(".parquet"):
            with open(os.path.join(landed, name), "wb") as file:
                file.write(b"deliberately corrupted for this test")
    with pytest.raises(Exception):
        ingest.refresh_nav_from_payloads(spark, small_dir, out_dir)
    assert current_version(spark, f"{out_dir}/landed/payload_nav") == landed


def test_a_rejected_load_names_its_rules_and_keeps_the_previous_one(spark, small_dir, out_dir):
    ingest.load_fund_warehouse(spark, small_dir, f"{out_dir}/out")
    loaded = ingest.current_load(spark, f"{out_dir}/out")
    assert spark.sql("SELECT count(*) AS n FROM dim_fund WHERE amfi_code > :least", args={"least": 0}).first().n > 0
    source = f"{out_dir}/broken"
    os.makedirs(source)
    for name in os.listdir(small_dir):
        if name != "fund_master.parquet":
            os.symlink(os.path.join(small_dir, name), f"{source}/{name}")
    funds = spark.read.parquet(f"{small_dir}/fund_master.parquet")
    funds.unionByName(funds.withColumn("fund_manager", F.lit("someone else"))).write.parquet(f"{source}/fund_master.parquet")
    with pytest.raises(ingest.RejectedLoad, match="funds pk"):
        ingest.load_fund_warehouse(spark, source, f"{out_dir}/out")
    assert ingest.current_load(spark, f"{out_dir}/out") == loaded


def test_a_missing_feed_has_no_count(spark, small_dir, out_dir):
    ingest.load_fund_warehouse(spark, small_dir, f"{out_dir}/out")
    source = f"{out_dir}/partial"
    os.makedirs(source)
    for name in os.listdir(small_dir):
        if name != "folio_counts.parquet":
            os.symlink(os.path.join(small_dir, name), f"{source}/{name}")
    rows = {r.table_name: r for r in ingest.reconcile_row_counts(spark, source, f"{out_dir}/out").collect()}
    assert rows["industry_folio_count"].cleaned_rows is None and not rows["industry_folio_count"].matches
    assert sum(r.matches for r in rows.values()) == 9


def test_scorecard_ratios_do_not_depend_on_doubled_closes(spark, small_dir):
    t = FundTables(spark, small_dir)
    index = returns.benchmark_returns(t.benchmarks, "NIFTY100")
    doubled = index.unionByName(index.withColumn("index_return", F.col("index_return") * 2))
    metrics = risk.fund_metrics(t.nav, doubled).select("amfi_code", "sharpe_ratio", "sortino_ratio").toPandas()
    alone = analytics.fund_sharpe_sortino(spark, small_dir).toPandas()
    assert diff(metrics, alone, ["amfi_code", "sharpe_ratio", "sortino_ratio"]) is None
