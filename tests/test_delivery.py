import os

import pytest
from compare import diff
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundspark.plans import analytics, delivery, ingest, reporting
from fundspark.plans.tables import FundTables
from fundspark.sources.feeds import RAW_FEEDS, read_csv_feed, write_csv


@pytest.fixture()
def csv_dir(spark, small_dir, out_dir):
    for name in RAW_FEEDS:
        write_csv(spark.read.parquet(f"{small_dir}/{name}.parquet"), f"{out_dir}/csv/{name}.csv")
    return f"{out_dir}/csv"


def test_jobs_give_the_same_rows_on_csv_feeds(spark, small_dir, csv_dir, out_dir):
    profile = delivery.import_csv_feeds(spark, csv_dir, out_dir).collect()
    assert len(profile) == sum(len(FundTables(spark, small_dir).raw(n).columns) for n in RAW_FEEDS)
    landed = delivery.landed_feeds(spark, csv_dir, out_dir)
    original = FundTables(spark, small_dir)
    for source in (csv_dir, landed):
        t = FundTables(spark, source)
        for table in ("funds", "nav", "transactions", "performance", "holdings", "house_aum", "benchmarks"):
            expected = getattr(original, table).replace("", None)  # an empty text is a null mark in CSV
            assert diff(getattr(t, table).toPandas(), expected.toPandas()) is None, table


def test_csv_null_marks_and_odd_text(spark, out_dir):
    rows = [(1, ' padded, "quoted"\nand broken ', 1.5), (2, "NA", None), (3, "", 2.0), (4, "n/a", 0.1)]
    write_csv(spark.createDataFrame(rows, "amfi_code long, fund_house string, expense_ratio_pct double"), f"{out_dir}/fund_master.csv")
    got = {r.amfi_code: (r.fund_house, r.expense_ratio_pct, r.plan) for r in FundTables(spark, out_dir).raw("fund_master").collect()}
    assert got == {1: (rows[0][1], 1.5, None), 2: (None, None, None), 3: (None, 2.0, None), 4: ("n/a", 0.1, None)}


def test_csv_reports_keep_every_digit(spark, small_dir, out_dir):
    figures = delivery.publish_csv_reports(spark, small_dir, out_dir)
    got = {r.amfi_code: r.value for r in figures.where("report = 'var_cvar_report' and metric = 'historical_var_95'").collect()}
    assert got == {r.amfi_code: r.historical_var_95 for r in analytics.fund_var_cvar(spark, small_dir, out_dir=out_dir).collect()}


def test_verification_runs_every_check(spark, small_dir, out_dir):
    rows = {(r.check_type, r.item): r for r in delivery.verify_warehouse(spark, small_dir, out_dir).collect()}
    assert len(rows) == 28 and all(rows[k].passed for k in rows if k[0] != "foreign_key")
    orphans = {(r.child_table, r.child_column): r.orphan_rows for r in ingest.foreign_key_violations(spark, small_dir).collect()}
    assert {k[1]: r.found for k, r in rows.items() if k[0] == "foreign_key"} == {f"{a}.{b}": n for (a, b), n in orphans.items()}
    assert rows[("report", "top_holdings")].found == reporting.top_holdings(spark, small_dir).count()


def _source_without(small_dir, folder, table):
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(small_dir, name), f"{folder}/{name}")
    return folder


def test_verification_does_not_look_at_another_load(spark, small_dir, out_dir):
    ingest.load_fund_warehouse(spark, small_dir, f"{out_dir}/other")
    source = _source_without(small_dir, f"{out_dir}/partial", "nav_history")
    rows = delivery.verify_warehouse(spark, source, f"{out_dir}/out").collect()
    assert len(rows) == 28 and not any(r.passed for r in rows)
    assert all(r.found is None for r in rows)


def test_verification_of_a_rejected_load(spark, small_dir, out_dir):
    source = _source_without(small_dir, f"{out_dir}/broken", "fund_master")
    funds = spark.read.parquet(f"{small_dir}/fund_master.parquet")
    funds.unionByName(funds.withColumn("fund_manager", F.lit("someone else"))).write.parquet(f"{source}/fund_master.parquet")
    rows = delivery.verify_warehouse(spark, source, f"{out_dir}/out").collect()
    assert len(rows) == 28 and all(r.found is None and not r.passed for r in rows)


def test_exploratory_datasets_are_written_together(spark, small_dir, out_dir):
    rows = {r.dataset: r for r in reporting.exploratory_refresh(spark, small_dir, out_dir).collect()}
    assert sorted(r.chart for r in rows.values()) == list(range(1, 17))
    for name, job in (("sip_by_state", reporting.sip_by_state), ("sector_allocation", analytics.sector_allocation)):
        assert rows[name].dataset_rows == job(spark, small_dir).count()


def test_tasks_share_a_csv_file_unless_fields_hold_line_breaks(spark, out_dir):
    schema = StructType.fromDDL("id long, note string")
    notes = ["plain", 'says ""hi"", twice', "a, b", ""]
    for name, extra, shared in (("lines", "", True), ("breaks", '7,"two\nlines"\n', False), ("stray", '7,5" pipe\n8,"x"\n', False)):
        path = f"{out_dir}/{name}.csv"
        with open(path, "w") as file:
            file.write("id,note\n" + "".join(f'{k},"{notes[k % 4]}"\n' for k in range(4000)) + extra)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        try:
            rows = read_csv_feed(spark, path, schema)
            assert (rows.rdd.getNumPartitions() > 1) == shared
            found = [tuple(r) for r in rows.collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        added = {"lines": [], "breaks": [(7, "two\nlines")], "stray": [(7, '5" pipe'), (8, "x")]}[name]
        assert found == [(k, notes[k % 4].replace('""', '"') or None) for k in range(4000)] + added
