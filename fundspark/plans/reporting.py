"""Jobs for the standing reports, the exploratory tables and the dashboard.

Each job takes ``(spark, source_dir)`` and optional parameters and returns
a DataFrame. :func:`export_dashboard` writes all dashboard datasets.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fundspark.functions.columns import finite_or_null
from fundspark.operators import dashboard, explore, reports
from fundspark.plans import analytics
from fundspark.plans.outputs import new_version, output_root, publish_counted, publish_json, run_concurrently
from fundspark.plans.tables import FundTables, fund_tables
from fundspark.session import temporary_staging


# --- standing reports -------------------------------------------------------------


def top_funds_by_aum(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The largest funds by reported AUM."""
    t = fund_tables(spark, source_dir)
    return reports.top_funds_by_aum(t.performance, t.funds, n)


def monthly_average_nav(spark: SparkSession, source_dir: str, limit: int | None = 20) -> DataFrame:
    """Mean NAV per scheme name, year and month; the first ``limit`` rows in key order."""
    t = fund_tables(spark, source_dir)
    return reports.monthly_average_nav(t.nav, t.funds, limit)


def sip_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's SIP inflow against the same month a year earlier."""
    return reports.sip_yoy_growth(fund_tables(spark, source_dir).sip_inflows)


def transactions_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction count, total and mean amount per state."""
    return reports.transactions_by_state(fund_tables(spark, source_dir).transactions)


def low_expense_funds(spark: SparkSession, source_dir: str, below: float = 1.0) -> DataFrame:
    """Funds with an expense ratio strictly below ``below``."""
    return reports.low_expense_funds(fund_tables(spark, source_dir).funds, below)


def returns_by_risk_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund count and mean reported returns per risk category."""
    t = fund_tables(spark, source_dir)
    return reports.returns_by_risk_category(t.performance, t.funds)


def top_holdings(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` heaviest positions of each fund."""
    t = fund_tables(spark, source_dir)
    return reports.top_holdings(t.holdings, t.funds, k)


def transactions_by_gender_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction count, total and mean per gender and age group."""
    return reports.transactions_by_gender_age(fund_tables(spark, source_dir).transactions)


def benchmark_beaters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funds whose reported 3-year return beats their benchmark's."""
    t = fund_tables(spark, source_dir)
    return reports.benchmark_beaters(t.performance, t.funds)


def preferred_payment_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most used payment mode per state."""
    return reports.preferred_payment_mode(fund_tables(spark, source_dir).transactions)


# --- exploratory tables --------------------------------------------------------------


def nav_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named NAV series with the highlighted market periods labelled."""
    t = fund_tables(spark, source_dir)
    return explore.nav_trends(t.nav, t.funds)


def risk_return_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported 3-year return against volatility and size per fund."""
    t = fund_tables(spark, source_dir)
    return explore.risk_return_profile(t.performance, t.funds)


def year_end_aum(spark: SparkSession, source_dir: str, years: Sequence[int] = explore.YEAR_END_YEARS) -> DataFrame:
    """Fund-house AUM on 31 December of chosen years."""
    return explore.year_end_aum(fund_tables(spark, source_dir).house_aum, years)


def category_return_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box statistics of reported 3-year return per category."""
    t = fund_tables(spark, source_dir)
    return explore.category_return_spread(t.performance, t.funds)


def sip_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly SIP inflow with all-time-high flags."""
    return explore.sip_trend(fund_tables(spark, source_dir).sip_inflows)


def category_inflow_matrix(spark: SparkSession, source_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Net inflow per category and month as a full grid."""
    return explore.category_inflow_matrix(fund_tables(spark, source_dir).category_inflows, months)


def folio_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and per-segment folio counts by month."""
    return explore.folio_trend(fund_tables(spark, source_dir).folio_counts)


def category_inflows_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net inflow per category and calendar year."""
    return explore.category_inflows_by_year(fund_tables(spark, source_dir).category_inflows)


def category_flow_momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month rolling net inflow per category and its change against the prior three months."""
    return explore.category_flow_momentum(fund_tables(spark, source_dir).category_inflows)


def age_group_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of transactions per age group."""
    return explore.age_group_share(fund_tables(spark, source_dir).transactions)


def sip_amount_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box statistics of SIP amounts per age group."""
    return explore.sip_amount_spread(fund_tables(spark, source_dir).transactions)


def gender_value_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount and share of amount per gender."""
    return explore.gender_value_share(fund_tables(spark, source_dir).transactions)


def sip_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIP amount per state."""
    return explore.sip_by_state(fund_tables(spark, source_dir).transactions)


def city_tier_value_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount and share per city tier."""
    return explore.city_tier_value_share(fund_tables(spark, source_dir).transactions)


def payment_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment mode's share of the year's amount."""
    return explore.payment_share_by_year(fund_tables(spark, source_dir).transactions)


# --- dashboard ------------------------------------------------------------------------


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline figures."""
    t = fund_tables(spark, source_dir)
    return dashboard.headline_kpis(t.funds, t.transactions, t.house_aum, t.folio_counts, t.sip_inflows)


def fund_performance_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive and reported metrics per fund, best Sharpe first."""
    t = fund_tables(spark, source_dir)
    return dashboard.fund_performance_table(t.funds, t.performance)


def scorecard_bands(spark: SparkSession, source_dir: str, scorecard: DataFrame | None = None) -> DataFrame:
    """Scorecard in display units with a quality band (computes the scorecard unless given)."""
    card = scorecard if scorecard is not None else analytics.fund_scorecard(spark, source_dir)
    return dashboard.scorecard_bands(card)


def latest_aum_by_house(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUM and scheme count per house on the latest date."""
    return dashboard.latest_aum_by_house(fund_tables(spark, source_dir).house_aum)


def aum_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total AUM per reported date."""
    return dashboard.aum_trend(fund_tables(spark, source_dir).house_aum)


def top_states(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    """Transaction count and total per state, largest first."""
    return dashboard.top_states(fund_tables(spark, source_dir).transactions, n)


def transaction_type_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total and share for the three transaction types."""
    return dashboard.transaction_type_split(fund_tables(spark, source_dir).transactions)


def age_group_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per age group: count, mean, total and SIP figures."""
    return dashboard.age_group_summary(fund_tables(spark, source_dir).transactions)


def monthly_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: count, total and per-type totals."""
    return dashboard.monthly_transactions(fund_tables(spark, source_dir).transactions)


def category_inflow_totals(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    """Net inflow per category over all months."""
    return dashboard.category_inflow_totals(fund_tables(spark, source_dir).category_inflows, n)


def gender_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per gender: count, total, mean and share of count."""
    return dashboard.gender_summary(fund_tables(spark, source_dir).transactions)


def city_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total per city tier."""
    return dashboard.city_tier_summary(fund_tables(spark, source_dir).transactions)


def payment_mode_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total per payment mode."""
    return dashboard.payment_mode_summary(fund_tables(spark, source_dir).transactions)


def tail_risk_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """VaR and CVaR in percent with severity bands."""
    return dashboard.tail_risk_bands(analytics.FundMetrics(spark, source_dir).var())


def sampled_nav_trend(
    spark: SparkSession, source_dir: str, funds: Sequence[int] | None = None, since: str = "2022-01-01", step: int = 5,
    scorecard: DataFrame | None = None,
) -> DataFrame:
    """Every ``step``-th NAV point of chosen funds (default: the five leaders), rebased."""
    t = fund_tables(spark, source_dir)
    if funds is None:
        card = scorecard if scorecard is not None else analytics.fund_scorecard(spark, source_dir)
        ids = card.where(F.col("rank_overall") <= 5).select("amfi_code")
    else:
        ids = t.funds.select("amfi_code").where(F.col("amfi_code").isin(list(funds)))
        ids = ids.unionByName(t.nav.select("amfi_code").where(F.col("amfi_code").isin(list(funds)))).distinct()
    return dashboard.sampled_nav_trend(t.nav, t.funds, ids, since, step)


def sampled_index_trend(spark: SparkSession, source_dir: str, index: str = "NIFTY50", step: int = 5) -> DataFrame:
    """Every ``step``-th close of one index, rebased."""
    return dashboard.sampled_index_trend(fund_tables(spark, source_dir).benchmarks, index, step)


def risk_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return/volatility points with bubble sizes."""
    return dashboard.risk_scatter(fund_tables(spark, source_dir).performance)


def fund_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct filter values for the fund table."""
    return dashboard.fund_facets(fund_performance_table(spark, source_dir))


def sip_growth_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest SIP month figures and growth since the first month."""
    return dashboard.sip_growth_kpis(fund_tables(spark, source_dir).sip_inflows)


def sip_vs_index(spark: SparkSession, source_dir: str, index: str = "NIFTY50", step: int = 5) -> DataFrame:
    """SIP inflow per month beside the sampled index level in or before that month."""
    t = fund_tables(spark, source_dir)
    sampled = dashboard.sampled_index_trend(t.benchmarks, index, step)
    return dashboard.sip_vs_index(t.sip_inflows, sampled)


def risk_grade_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funds per reported risk grade."""
    return dashboard.risk_grade_distribution(fund_performance_table(spark, source_dir))


def fund_short_names(spark: SparkSession, source_dir: str, width: int = 25) -> DataFrame:
    """Shortened scheme and house names for display."""
    return dashboard.fund_short_names(fund_tables(spark, source_dir).funds, width)


DASHBOARD_TRANSACTION_COLUMNS = (
    "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr", "state", "city_tier", "age_group", "gender", "payment_mode",
)

# The twenty dashboard datasets, under their export names.
DASHBOARD_DATASETS = {
    "kpis": headline_kpis,
    "fund_performance": fund_performance_table,
    "scorecard": scorecard_bands,
    "aum_by_house": latest_aum_by_house,
    "aum_trend": aum_trend,
    "sip_trend": sip_trend,
    "state_transactions": top_states,
    "txn_type_split": transaction_type_split,
    "age_group": age_group_summary,
    "monthly_transactions": monthly_transactions,
    "category_inflows": category_inflow_matrix,
    "category_inflow_totals": category_inflow_totals,
    "folio_trend": folio_trend,
    "gender_distribution": gender_summary,
    "city_tier": city_tier_summary,
    "payment_mode": payment_mode_summary,
    "var_cvar": tail_risk_bands,
    "nav_trend": sampled_nav_trend,
    "nifty_trend": sampled_index_trend,
    "risk_scatter": risk_scatter,
}


def null_non_finite(df: DataFrame) -> DataFrame:
    """NaN and infinities become null in every floating-point column."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: finite_or_null(c) for c in floats})


def export_dashboard(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None) -> DataFrame:
    """Write the twenty dashboard datasets as JSON folders; return (dataset, rows, path).

    Transactions and NAV are cleaned and stored once with the columns that the
    datasets use, so all datasets share one scan of each raw feed.
    """
    root = f"{output_root(spark, source_dir, out_dir)}/dashboard"
    with temporary_staging(spark):
        tables = fund_tables(spark, source_dir).storing(transactions=DASHBOARD_TRANSACTION_COLUMNS, nav=())
        # The scorecard is built on a side thread, so the datasets that do not need it are written meanwhile.
        with ThreadPoolExecutor(max_workers=1) as side:
            card = side.submit(copy_context().run, analytics.fund_scorecard, spark, tables, out_dir)

            def export(name: str, job):
                def task():
                    more = {"scorecard": card.result()} if name in ("scorecard", "nav_trend") else {}
                    return publish_json(null_non_finite(job(spark, tables, **more)), f"{root}/{name}")
                return task

            written = run_concurrently({name: export(name, job) for name, job in DASHBOARD_DATASETS.items()})
    summary = [(name, rows, path) for name, (path, rows) in written.items()]
    return spark.createDataFrame(summary, "dataset string, rows long, path string")


# The datasets behind the exploratory charts, in chart order.
EXPLORATORY_DATASETS = {
    "nav_trends": nav_trends,
    "return_correlation": analytics.return_correlation,
    "risk_return_profile": risk_return_profile,
    "year_end_aum": year_end_aum,
    "category_return_spread": category_return_spread,
    "sip_trend": sip_trend,
    "category_inflow_matrix": category_inflow_matrix,
    "folio_trend": folio_trend,
    "category_inflows_by_year": category_inflows_by_year,
    "age_group_share": age_group_share,
    "sip_amount_spread": sip_amount_spread,
    "gender_value_share": gender_value_share,
    "sip_by_state": sip_by_state,
    "city_tier_value_share": city_tier_value_share,
    "payment_share_by_year": payment_share_by_year,
    "sector_allocation": analytics.sector_allocation,
}


def exploratory_refresh(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None) -> DataFrame:
    """Write the sixteen exploratory datasets; return the rows of each.

    All go to one new version folder, whose ``_datasets`` table is written
    last: a version without it is unfinished, and earlier ones stay as they
    are. Cleaned transactions and NAV are stored once and shared.
    """
    folder = new_version(f"{output_root(spark, source_dir, out_dir)}/exploratory")
    with temporary_staging(spark):
        tables = fund_tables(spark, source_dir).storing(transactions=DASHBOARD_TRANSACTION_COLUMNS, nav=())
        written = run_concurrently({
            name: lambda name=name, job=job: publish_counted(job(spark, tables), f"{folder}/{name}")[1] for name, job in EXPLORATORY_DATASETS.items()
        })
    rows = [(chart, name, written[name]) for chart, name in enumerate(EXPLORATORY_DATASETS, 1)]
    return publish_counted(spark.createDataFrame(rows, "chart int, dataset string, dataset_rows long"), f"{folder}/_datasets")[0]
