import os
from collections import Counter

from fundspark.operators import cleaning
from fundspark.plans import delivery, ingest
from fundspark.plans.outputs import current_version
from fundspark.plans.refresh import daily_refresh

STEPS = ["quality_report", "clean_feeds", "load_fund_warehouse", "verify_warehouse", "exploratory_refresh", "fund_analytics_refresh",
         "advanced_analytics_refresh", "export_dashboard"]


def test_every_step_is_tried_and_none_uses_an_earlier_run(spark, small_dir, out_dir):
    rows = daily_refresh(spark, small_dir, f"{out_dir}/out").orderBy("step").collect()
    assert [(r.step, r.name, r.status) for r in rows] == [(k, name, "SUCCESS") for k, name in enumerate(STEPS, 1)]
    assert [r.result_rows for r in rows][2:5] == [11, 28, 16] and rows[0].result_rows is None and rows[7].result_rows is None
    cleaned = ingest.reconcile_row_counts(spark, small_dir, f"{out_dir}/out").agg({"cleaned_rows": "sum"}).first()[0]
    assert rows[1].result_rows == cleaned
    assert all(current_version(spark, f"{out_dir}/out/{t}") for t in ("clean/fact_nav", "clean/dim_fund", "reports/fund_scorecard", "reports/sector_hhi"))

    source = f"{out_dir}/partial"
    os.makedirs(source)
    for name in os.listdir(small_dir):
        if name != "nav_history.parquet":
            os.symlink(os.path.join(small_dir, name), f"{source}/{name}")
    rows = {r.name: r for r in daily_refresh(spark, source, f"{out_dir}/out").collect()}
    failed = {name for name, r in rows.items() if r.status == "FAILED"}
    assert {"clean_feeds", "load_fund_warehouse", "fund_analytics_refresh"} <= failed and "verify_warehouse" not in failed
    assert all(rows[name].result_rows is None for name in failed)
    checks = spark.read.parquet(current_version(spark, f"{out_dir}/out/reports/warehouse_checks"))
    assert checks.count() == 28 and checks.where("passed").count() == 0
    assert delivery.verify_warehouse(spark, small_dir, f"{out_dir}/out").where("passed").count() > 20


def test_each_feed_is_cleaned_once_for_all_steps(spark, small_dir, out_dir, monkeypatch):
    cleaned = Counter()

    def counted(name, clean):
        def run(raw):
            cleaned[name] += 1
            return clean(raw)

        return run

    for name in ("clean_nav_history", "clean_investor_transactions", "standardise_transactions", "valid_nav"):
        monkeypatch.setattr(cleaning, name, counted(name, getattr(cleaning, name)))
    assert {r.status for r in daily_refresh(spark, small_dir, out_dir).collect()} == {"SUCCESS"}
    assert cleaned == {"clean_nav_history": 1, "clean_investor_transactions": 1, "valid_nav": 1}
    loaded = ingest.current_load(spark, out_dir)
    for table in ("fact_nav", "fact_transactions", "fact_aum"):
        rows = spark.read.parquet(current_version(spark, f"{out_dir}/clean/{table}"))
        again = spark.read.parquet(f"{loaded}/{table}").select(rows.columns)
        assert rows.count() == again.count() > 0 and rows.exceptAll(again).isEmpty()
