"""Jobs that clean the raw feeds, load the warehouse and check data quality.

Every job takes ``(spark, source_dir)`` plus optional parameters and returns
a DataFrame. Jobs that the warehouse depends on also write their table
(as its new version) under :func:`fundspark.plans.outputs.output_root`.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.ordering import sequential_ids
from fundspark.operators import cleaning, quality
from fundspark.plans.outputs import current_version, output_root, publish, publish_counted, run_concurrently
from fundspark.plans.tables import LOADED_AS, FundTables, fund_tables
from fundspark.session import list_folder, temporary_staging
from fundspark.sources.feeds import RAW_FEEDS, feed_catalog as catalog_of
from fundspark.sources.payloads import flatten_nav_payloads as flatten, latest_payload_nav


def clean_nav_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily NAV per fund on every calendar day of its history (written as ``fact_nav``).

    Also writes ``nav_cleaning_report``: rows dropped as duplicates and as
    invalid.
    """
    t = FundTables(spark, source_dir)
    root = output_root(spark, source_dir, out_dir)
    publish(cleaning.nav_cleaning_counts(t.raw("nav_history")), f"{root}/reports/nav_cleaning_report")
    return publish(t.nav, f"{root}/clean/fact_nav")


def clean_investor_transactions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned, numbered transactions (written as ``fact_transactions``)."""
    with temporary_staging(spark):
        numbered = FundTables(spark, source_dir).transactions_with_ids
        return publish(numbered, f"{output_root(spark, source_dir, out_dir)}/clean/fact_transactions")


def clean_scheme_performance(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reported metrics with numeric returns and the two flags (written)."""
    t = FundTables(spark, source_dir)
    return publish(t.performance, f"{output_root(spark, source_dir, out_dir)}/clean/fact_performance")


def clean_fund_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund master stripped, deduplicated, launch date parsed."""
    return FundTables(spark, source_dir).funds


def clean_portfolio_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdings stripped, deduplicated, portfolio date parsed."""
    return FundTables(spark, source_dir).holdings


def clean_house_aum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund-house AUM stripped, deduplicated, date parsed."""
    return FundTables(spark, source_dir).house_aum


def clean_sip_inflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly SIP inflows stripped, deduplicated, month normalised."""
    return FundTables(spark, source_dir).sip_inflows


def clean_category_inflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category inflows stripped, deduplicated, month normalised."""
    return FundTables(spark, source_dir).category_inflows


def clean_folio_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folio counts stripped, deduplicated, month normalised."""
    return FundTables(spark, source_dir).folio_counts


def clean_benchmark_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index closes stripped and deduplicated."""
    return FundTables(spark, source_dir).benchmarks


def build_date_dimension(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calendar over the NAV, transaction and index dates (written as ``dim_date``)."""
    t = FundTables(spark, source_dir)
    return publish(t.calendar, f"{output_root(spark, source_dir, out_dir)}/clean/dim_date")


# --- warehouse -------------------------------------------------------------------

# Rules whose violation makes a load unusable: keys that joins rely on.
BLOCKING_RULES = (
    ("funds", "pk"),
    ("nav", "pk"),
    ("funds", "not_null:amfi_code"),
    ("nav", "not_null:date"),
    ("nav", "not_null:nav"),
    ("transactions", "not_null:amfi_code"),
    ("transactions", "not_null:investor_id"),
    ("transactions", "not_null:transaction_type"),
    ("transactions", "not_null:amount_inr"),
)


class RejectedLoad(ValueError):
    """A warehouse load broke a rule that joins rely on; the previous load stays current."""


def _checked_tables(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "funds": cleaned["dim_fund"],
        "nav": cleaned["fact_nav"],
        "transactions": cleaned["fact_transactions"],
        "performance": cleaned["fact_performance"],
        "sip_inflows": cleaned["sip_inflows"],
        "folio_counts": cleaned["industry_folio_count"],
    }


def _with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Surrogate ids 1..n in load order (no shuffle, no single task)."""
    return sequential_ids(df, name)


PERFORMANCE_LOAD_COLUMNS = (
    "amfi_code", "return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta",
    "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct", "aum_crore", "expense_ratio_pct",
    "morningstar_rating", "risk_grade", "anomaly_flag",
)

# Tables that get a surrogate row id at load, with the id column name.
ROW_ID_TABLES = {
    "fact_aum": "aum_id",
    "category_inflows": "id",
    "portfolio_holdings": "id",
    "benchmark_indices": "id",
}


def current_load(spark: SparkSession, root: str, since: float = 0) -> str | None:
    """Folder of the latest warehouse load under ``root`` committed at or after ``since`` (seconds), if any."""
    path = f"{root}/warehouse/_loads"
    if list_folder(spark, path) is None:
        return None
    log = spark.read.schema("folder string, committed_at double").json(path)
    row = log.where(F.col("committed_at") >= since).agg(F.max_by("folder", "committed_at").alias("f")).first()
    return row["f"] if row else None


def load_fund_warehouse(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the 11 warehouse tables, validated before it replaces the previous load.

    The new load is written to a fresh folder; blocking constraint checks
    run on the written tables; only if they pass is the folder appended to
    the load log, which is what makes it current. A failed or interrupted
    run therefore leaves the previous load in place, and a rerun writes a
    new folder instead of doubling rows. Broken blocking rules raise
    :class:`RejectedLoad`; the counts of all rules are stored with the load as
    ``_violations``. The tables of a good load are registered for SQL. Returns
    source and loaded row counts per table.
    """
    with temporary_staging(spark):
        return _load_fund_warehouse(spark, source_dir, out_dir)


def _load_fund_warehouse(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None) -> DataFrame:
    t = fund_tables(spark, source_dir)
    root = output_root(spark, source_dir, out_dir)
    folder = f"{root}/warehouse/load-{int(time.time())}-{uuid.uuid4().hex[:8]}"
    # Transactions are numbered inside their own write task (numbering stages
    # its slices when built), so it overlaps with the other tables' writes.
    cleaned = t.cleaned(numbered=False)
    cleaned["fact_performance"] = cleaned["fact_performance"].select(*PERFORMANCE_LOAD_COLUMNS)
    cleaned["dim_date"] = t.calendar

    def write(name: str, df: DataFrame):
        def task():
            if name == "fact_transactions":
                to_write = t.transactions_with_ids
            elif name in ROW_ID_TABLES:
                to_write = _with_row_ids(df, ROW_ID_TABLES[name])
            else:
                to_write = df
            return publish_counted(to_write, f"{folder}/{name}")
        return task

    written = run_concurrently({name: write(name, df) for name, df in cleaned.items()})
    stored = {name: w[0] for name, w in written.items()}
    source_rows = {name: w[1] for name, w in written.items()}
    checks, _ = publish_counted(quality.constraint_violations(_checked_tables(stored)), f"{folder}/_violations")
    broken = [
        f"{r.table_name} {r.rule}: {r.violations}" for r in checks.where("violations > 0").collect() if (r.table_name, r.rule) in BLOCKING_RULES
    ]
    if broken:
        raise RejectedLoad("; ".join(sorted(broken)))
    loaded = None
    for name, df in stored.items():
        one = df.agg(F.count(F.lit(1)).cast("long").alias("loaded_rows")).select(F.lit(name).alias("table_name"), "loaded_rows")
        loaded = one if loaded is None else loaded.unionByName(one)
    sources = spark.createDataFrame(list(source_rows.items()), "table_name string, source_rows long")
    counts = sources.join(loaded, "table_name", "left").select("table_name", "source_rows", "loaded_rows")
    result = publish(counts, f"{folder}/_counts")
    log = spark.createDataFrame([(folder, time.time())], "folder string, committed_at double")
    log.write.mode("append").json(f"{root}/warehouse/_loads")
    open_warehouse(spark, folder)
    return result


def open_warehouse(spark: SparkSession, folder: str, tables: tuple[str, ...] | None = None) -> list[str]:
    """Register the tables of one load as temporary views for SQL.

    Queries can then bind values safely, e.g.
    ``spark.sql("SELECT * FROM dim_fund WHERE risk_category = :risk", args={"risk": "Low"})``.
    """
    names = tables or (
        "dim_fund", "fact_nav", "fact_transactions", "fact_performance", "portfolio_holdings",
        "benchmark_indices", "fact_aum", "sip_inflows", "category_inflows", "industry_folio_count", "dim_date",
    )
    names = [name for name in names if not name.startswith("_")]
    for name in names:
        spark.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)
    return names


def _rows_or_none(read: Callable[[], DataFrame]) -> int | None:
    """Number of rows; None if the table's files do not exist. Other errors are raised."""
    try:
        return read().count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def reconcile_row_counts(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None, loaded_since: float = 0) -> DataFrame:
    """Cleaned row counts against the current load's row counts for ten tables.

    Runs a load first when none is current and all feeds are there. A count
    whose feed or loaded table is missing is null; so are the loaded rows when
    that load is rejected.
    """
    t = fund_tables(spark, source_dir)
    root = output_root(spark, source_dir, out_dir)
    names = {name: attribute for attribute, name in LOADED_AS.items() if name != "dim_date"}
    cleaned = run_concurrently({name: lambda a=attribute: _rows_or_none(lambda: getattr(t, a)) for name, attribute in names.items()})
    if current_load(spark, root, loaded_since) is None and None not in cleaned.values():
        with suppress(RejectedLoad):
            load_fund_warehouse(spark, t, out_dir)
    folder = current_load(spark, root, loaded_since)
    loaded = {name: folder and _rows_or_none(lambda: spark.read.parquet(f"{folder}/{name}")) for name in names}
    rows = [(name, cleaned[name], loaded[name], cleaned[name] is not None and cleaned[name] == loaded[name]) for name in names]
    return spark.createDataFrame(rows, "table_name string, cleaned_rows long, loaded_rows long, matches boolean")


# --- payloads ------------------------------------------------------------------


def flatten_nav_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed NAV responses as one row per fund and listed date, with a status per fetch."""
    flat = flatten(FundTables(spark, source_dir).raw("nav_payloads"))
    return flat.select("amfi_code", "fetched_at", "scheme_name", "date", "nav", "status")


def refresh_nav_from_payloads(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest successful fetch per fund, merged into the landed NAV table by fund and date.

    The landed table keeps, per (fund, date), the row from the newest
    fetch seen so far; older rows for the same key are replaced.
    """
    fresh = latest_payload_nav(flatten(FundTables(spark, source_dir).raw("nav_payloads")))
    path = f"{output_root(spark, source_dir, out_dir)}/landed/payload_nav"
    landed = current_version(spark, path)
    if landed:
        previous = spark.read.parquet(landed)
        older = previous.join(fresh.select("amfi_code", "date"), ["amfi_code", "date"], "left_anti")
        publish(older.unionByName(fresh), path)
    else:
        publish(fresh, path)
    return fresh


# --- quality -----------------------------------------------------------------------


def feed_catalog(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = RAW_FEEDS) -> DataFrame:
    """Row count, width, first columns and join hint of each raw feed."""
    t = FundTables(spark, source_dir)
    return catalog_of({n: t.raw(n) for n in tables}, tables)


def null_profile(
    spark: SparkSession, source_dir: str, columns: tuple[tuple[str, str], ...] = (("sip_inflows", "yoy_growth_pct"),)
) -> DataFrame:
    """Null count and share of chosen raw columns."""
    t = FundTables(spark, source_dir)
    return quality.null_profile({tbl: t.raw(tbl) for tbl, _ in columns}, columns)


def sip_below_minimum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw SIP rows below their fund's minimum SIP amount: count and smallest amount."""
    t = FundTables(spark, source_dir)
    return quality.sip_below_minimum(t.raw("investor_transactions"), t.raw("fund_master"))


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund id coverage between the fund master and raw NAV history."""
    t = FundTables(spark, source_dir)
    return quality.key_coverage(t.raw("fund_master"), t.raw("nav_history"))


def nav_staleness(
    spark: SparkSession, source_dir: str, as_of: str | None = None, max_business_days: int = 3
) -> DataFrame:
    """Weekdays each fund's latest valid NAV lags behind the freshest NAV date (or ``as_of``)."""
    t = FundTables(spark, source_dir)
    return quality.nav_staleness(t.funds, t.nav_observed, as_of, max_business_days)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts over the warehouse's eight foreign keys, on the cleaned tables."""
    t = FundTables(spark, source_dir)
    children = {
        "nav": t.nav, "transactions": t.transactions, "performance": t.performance, "holdings": t.holdings,
        "aum": t.house_aum, "index_closes": t.benchmarks,
    }
    return quality.foreign_key_violations(children, {"funds": t.funds, "calendar": t.calendar})


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key, not-null and allowed-value violations of the cleaned tables."""
    t = FundTables(spark, source_dir)
    return quality.constraint_violations({
        "funds": t.funds, "nav": t.nav, "transactions": t.transactions, "performance": t.performance,
        "sip_inflows": t.sip_inflows, "folio_counts": t.folio_counts,
    })


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue, null profile, SIP-minimum and key-coverage findings in one table."""
    return quality.quality_report(
        feed_catalog(spark, source_dir),
        null_profile(spark, source_dir),
        sip_below_minimum(spark, source_dir),
        key_coverage(spark, source_dir),
    )
