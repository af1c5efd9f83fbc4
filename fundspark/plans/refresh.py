"""The daily run: everything that is published from the raw feeds, step by step."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundspark.plans import analytics, delivery, ingest, reporting
from fundspark.plans.outputs import output_root, publish, run_concurrently
from fundspark.plans.tables import LOADED_AS, FundTables

RESULT = "step int, name string, status string, result_rows long, duration_sec double"
LOG = logging.getLogger(__name__)

# Cleaned feeds by their name in FundTables: those whose jobs return them without writing, and those whose jobs write them.
PLAIN_FEEDS = {
    "funds": ingest.clean_fund_master, "holdings": ingest.clean_portfolio_holdings, "house_aum": ingest.clean_house_aum,
    "sip_inflows": ingest.clean_sip_inflows, "category_inflows": ingest.clean_category_inflows,
    "folio_counts": ingest.clean_folio_counts, "benchmarks": ingest.clean_benchmark_closes,
}
WRITTEN_FEEDS = {
    "nav": ingest.clean_nav_history, "transactions": ingest.clean_investor_transactions, "performance": ingest.clean_scheme_performance,
}


def clean_feeds(tables: FundTables, out_dir: str) -> int:
    """Write the ten cleaned feeds; return their rows together. ``tables`` then reads those that were written."""
    spark, source_dir = tables.spark, tables.source_dir

    def keep(name: str, clean: Callable[[], DataFrame]) -> Callable[[], int]:
        def task() -> int:
            stored = clean()
            written[name] = stored
            return stored.count()

        return task

    written: dict[str, DataFrame] = {}
    tasks = {name: keep(name, lambda name=name, job=job: publish(job(spark, source_dir), f"{out_dir}/clean/{LOADED_AS[name]}")) for name, job in PLAIN_FEEDS.items()}
    tasks |= {name: keep(name, lambda job=job: job(spark, source_dir, out_dir)) for name, job in WRITTEN_FEEDS.items()}
    try:
        return sum(run_concurrently(tasks).values())
    finally:
        for name, stored in written.items():
            tables.use_stored(name, stored)


def write_only(_: DataFrame) -> None:
    """For steps whose outputs are what counts, not the rows that they return."""


def daily_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the eight steps in order and report how each went.

    A step that raises an error is logged and marked FAILED, and the later ones
    are still tried. Each feed is cleaned once: later steps read what this run
    has written, and clean a feed themselves only where that failed. The
    verification looks at this run's warehouse load only. Every run writes new
    versions, so a rerun on the same feeds leaves the same tables and reports.
    """
    root, started = output_root(spark, source_dir, out_dir), time.time()
    tables = FundTables(spark, source_dir)
    steps: dict[str, Callable[[], int | None]] = {
        "quality_report": lambda: write_only(publish(ingest.quality_report(spark, source_dir), f"{root}/reports/quality_report")),
        "clean_feeds": lambda: clean_feeds(tables, root),
        "load_fund_warehouse": lambda: ingest.load_fund_warehouse(spark, tables, root).count(),
        "verify_warehouse": lambda: publish(
            delivery.verify_warehouse(spark, tables, root, loaded_since=started), f"{root}/reports/warehouse_checks").count(),
        "exploratory_refresh": lambda: reporting.exploratory_refresh(spark, tables, root).count(),
        "fund_analytics_refresh": lambda: analytics.fund_analytics_refresh(spark, tables, root).count(),
        "advanced_analytics_refresh": lambda: analytics.advanced_analytics_refresh(spark, tables, root).count(),
        "export_dashboard": lambda: write_only(reporting.export_dashboard(spark, tables, root)),
    }
    rows = []
    for step, (name, run) in enumerate(steps.items(), 1):
        begun, count, status = time.time(), None, "SUCCESS"
        try:
            count = run()
        except Exception:  # whatever stops one step is reported, and the next is tried
            LOG.exception("%s failed", name)
            status = "FAILED"
        rows.append((step, name, status, count, time.time() - begun))
    return spark.createDataFrame(rows, RESULT)
