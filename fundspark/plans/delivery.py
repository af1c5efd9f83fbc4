"""Jobs around the warehouse: landing CSV feeds, publishing CSV reports and verifying a load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundspark.operators import quality
from fundspark.plans import analytics, ingest, reporting
from fundspark.plans.outputs import new_version, output_root, publish_counted, run_concurrently
from fundspark.plans.tables import LOADED_AS, FundTables, fund_tables
from fundspark.session import list_folder
from fundspark.sources.feeds import RAW_FEEDS, read_csv_feed, read_table, write_csv

PROFILE = "_profile"


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Rows, non-null values and distinct values of every column of one table.

    Values are counted before columns are summed up, so a frequent value is
    one row per task in the shuffle.
    """
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns]
    values = table.select(F.explode(F.array(*columns)).alias("_v")).groupBy("_v.column_name", "_v.value").count()
    found = values.groupBy("column_name").agg(
        F.sum("count").alias("data_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("filled"), F.count("value").alias("distinct_values")
    )
    every = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("data_rows", "filled", "distinct_values")]
    return every.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts)


def import_csv_feeds(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the ten feeds of a folder of headed CSV files as typed tables; return a profile of every column.

    Every import is a new folder, which every job accepts as its source; the
    newest complete one is :func:`landed_feeds`.
    """
    folder = new_version(f"{output_root(spark, csv_dir, out_dir)}/feeds")

    def land(name: str) -> Callable[[], DataFrame]:
        return lambda: publish_counted(read_table(spark, csv_dir, name), f"{folder}/{name}.parquet")[0]

    landed = run_concurrently({name: land(name) for name in RAW_FEEDS})
    parts = [column_profile(name, table) for name, table in landed.items()]
    profile = parts[0]
    for part in parts[1:]:
        profile = profile.unionByName(part)
    return publish_counted(profile, f"{folder}/{PROFILE}")[0]


def landed_feeds(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> str | None:
    """Folder of the newest complete import of ``csv_dir``; None before the first."""
    root = f"{output_root(spark, csv_dir, out_dir)}/feeds"
    complete = [v for v in list_folder(spark, root) or [] if "_SUCCESS" in (list_folder(spark, f"{root}/{v}/{PROFILE}") or [])]
    return f"{root}/{complete[-1]}" if complete else None


def publish_csv_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the alpha and beta, scorecard and tail-risk reports as headed CSV; return their figures as read back."""
    root = f"{output_root(spark, source_dir, out_dir)}/csv"
    metrics = analytics.FundMetrics(spark, FundTables(spark, source_dir).storing(nav=()))  # cleaned once for all three reports
    reports = {
        "alpha_beta": metrics.alpha_beta().select("amfi_code", "scheme_name", "alpha", "beta"),
        "fund_scorecard": metrics.scorecard().orderBy("rank_overall", "amfi_code"),
        "var_cvar_report": metrics.var(),
    }
    figures = None
    for name, report in reports.items():
        path = new_version(f"{root}/{name}")
        write_csv(report, path)
        doubles = [f.name for f in report.schema.fields if isinstance(f.dataType, DoubleType)]
        read = read_csv_feed(spark, path, report.schema).unpivot("amfi_code", doubles, "metric", "value")
        one = read.select(F.lit(name).alias("report"), "amfi_code", "metric", "value")
        figures = one if figures is None else figures.unionByName(one)
    return figures


SQL_REPORTS = {
    "top_funds_by_aum": reporting.top_funds_by_aum,
    "monthly_average_nav": reporting.monthly_average_nav,
    "sip_yoy_growth": reporting.sip_yoy_growth,
    "transactions_by_state": reporting.transactions_by_state,
    "low_expense_funds": reporting.low_expense_funds,
    "returns_by_risk_category": reporting.returns_by_risk_category,
    "top_holdings": reporting.top_holdings,
    "transactions_by_gender_age": reporting.transactions_by_gender_age,
    "benchmark_beaters": reporting.benchmark_beaters,
    "preferred_payment_mode": reporting.preferred_payment_mode,
}


class LoadedTables(FundTables):
    """The tables of one load, read by name when they are first used; without a load there are none."""

    def __init__(self, spark: SparkSession, source_dir: str, folder: str | None):
        super().__init__(spark, source_dir)
        self.opened = set(ingest.open_warehouse(spark, folder, tuple(list_folder(spark, folder) or ()))) if folder else set()

    def __getattribute__(self, name: str):
        if name not in LOADED_AS:
            return super().__getattribute__(name)
        if LOADED_AS[name] not in self.opened:
            raise LookupError(f"{LOADED_AS[name]} is not loaded")
        return self.spark.table(LOADED_AS[name])


def verify_warehouse(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None, loaded_since: float = 0) -> DataFrame:
    """One row per check of the loaded warehouse: foreign keys, row counts and the standing reports.

    A check that cannot run has no ``found`` value and has not passed; the
    others still run. Only this source's load is looked at, whatever else the
    session has opened, and none from before ``loaded_since`` (seconds).
    """
    counts = {r.table_name: r for r in ingest.reconcile_row_counts(spark, source_dir, out_dir, loaded_since).collect()}
    loaded = LoadedTables(spark, fund_tables(spark, source_dir).source_dir, ingest.current_load(spark, output_root(spark, source_dir, out_dir), loaded_since))
    children = {"nav": "nav", "transactions": "transactions", "performance": "performance", "holdings": "holdings", "aum": "house_aum", "index_closes": "benchmarks"}

    def orphans(child: str) -> Callable[[], dict[str, int]]:
        def run() -> dict[str, int]:
            rows = quality.child_key_violations(child, getattr(loaded, children[child]), {"funds": loaded.funds, "calendar": loaded.calendar})
            return {r.child_column: r.orphan_rows for r in rows.collect()}

        return run

    def attempt(check: Callable[[], object]) -> Callable[[], object]:
        def run() -> object:
            try:
                return check()
            except Exception:  # whatever stops one check is its result
                return None

        return run

    found = run_concurrently({
        **{child: attempt(orphans(child)) for child in children},
        **{name: attempt(lambda job=job: job(spark, loaded).count()) for name, job in SQL_REPORTS.items()},
    })
    rows = []
    for child, column, _ in quality.FOREIGN_KEYS:
        broken = (found[child] or {}).get(column)
        rows.append(("foreign_key", f"{child}.{column}", broken, broken == 0))
    rows += [("row_count", name, r.loaded_rows, r.matches) for name, r in counts.items()]
    rows += [("report", name, found[name], found[name] is not None) for name in SQL_REPORTS]
    return spark.createDataFrame(rows, "check_type string, item string, found long, passed boolean")
