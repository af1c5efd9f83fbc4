"""The standing SQL reports over the warehouse tables.

Each report is a short declarative plan: joins to the fund master (a
dimension, left for the planner to broadcast when its size allows), grouped
aggregates with partial aggregation, and distributed top-k where a report
keeps only the first rows. Rounding is half away from zero (Spark's
``round``) and happens only on output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.columns import safe_ratio


def _numbered_top(df: DataFrame, order: list, n: int | None, name: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` with a 1..n ``name`` column (a top-k report)."""
    top = df.orderBy(*order).limit(n) if n is not None else df
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_funds_by_aum(performance: DataFrame, funds: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` funds with the largest reported AUM (repeated rows may repeat)."""
    joined = performance.select("amfi_code", "aum_crore").join(
        funds.select("amfi_code", "scheme_name", "fund_house"), "amfi_code", "inner"
    )
    order = [F.col("aum_crore").desc_nulls_last(), F.col("amfi_code").asc()]
    return _numbered_top(joined, order, n).select("rank", "amfi_code", "scheme_name", "fund_house", "aum_crore")


def monthly_average_nav(nav: DataFrame, funds: DataFrame, limit: int | None = 20) -> DataFrame:
    """Mean filled NAV per scheme name, year and month (4 places), first rows in key order.

    Year and month come straight from the date: every NAV day is in the
    calendar dimension, so joining it would only add a shuffle.
    """
    joined = nav.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner")
    agg = joined.groupBy("scheme_name", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.round(F.avg("nav"), 4).alias("avg_nav")
    )
    ordered = agg.orderBy("scheme_name", "year", "month")
    return ordered.limit(limit) if limit is not None else ordered


def sip_yoy_growth(sip: DataFrame) -> DataFrame:
    """Each month against the same month a year earlier (months without a match drop)."""
    cur = sip.where(F.col("month").isNotNull()).select(
        F.col("month").alias("current_month"),
        F.col("sip_inflow_crore").alias("current_inflow_cr"),
        F.col("yoy_growth_pct").alias("reported_yoy_growth_pct"),
        F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), -12), "yyyy-MM").alias("_prev_key"),
    )
    prev = sip.select(F.col("month").alias("previous_year_month"), F.col("sip_inflow_crore").alias("previous_inflow_cr"))
    joined = cur.join(prev, cur["_prev_key"] == prev["previous_year_month"], "inner")
    growth = safe_ratio(100.0 * (F.col("current_inflow_cr") - F.col("previous_inflow_cr")), F.col("previous_inflow_cr"))
    return joined.select(
        "current_month", "current_inflow_cr", "previous_year_month", "previous_inflow_cr",
        F.round(growth, 2).alias("calculated_yoy_growth_pct"), "reported_yoy_growth_pct",
    )


def _amount_summary(tx: DataFrame, keys: list[str]) -> DataFrame:
    return tx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.round(F.sum("amount_inr"), 2).alias("total_amount_inr"),
        F.round(F.avg("amount_inr"), 2).alias("avg_amount_inr"),
    )


def transactions_by_state(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per state (2 places), all transaction types."""
    return _amount_summary(tx, ["state"]).orderBy(F.col("total_amount_inr").desc())


def low_expense_funds(funds: DataFrame, below: float = 1.0) -> DataFrame:
    """Funds with an expense ratio strictly below ``below``, cheapest first."""
    return funds.where(F.col("expense_ratio_pct") < below).select(
        "amfi_code", "scheme_name", "plan", "expense_ratio_pct"
    ).orderBy("expense_ratio_pct", "amfi_code")


def returns_by_risk_category(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Fund count and mean reported 1/3/5-year returns per risk category."""
    joined = performance.join(funds.select("amfi_code", "risk_category"), "amfi_code", "inner")
    return joined.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("fund_count"),
        F.round(F.avg("return_1yr_pct"), 2).alias("avg_return_1yr_pct"),
        F.round(F.avg("return_3yr_pct"), 2).alias("avg_return_3yr_pct"),
        F.round(F.avg("return_5yr_pct"), 2).alias("avg_return_5yr_pct"),
    ).orderBy(F.col("avg_return_3yr_pct").desc_nulls_last())


def top_holdings(holdings: DataFrame, funds: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` heaviest positions of each fund.

    Ranked before the names are joined: Spark plans ``row_number() <= k``
    as a window group limit that keeps only the top ``k`` rows per fund on
    the map side, so a fund with a huge holdings history never reaches one
    task whole, and the join sees ``k`` rows per fund.
    """
    w = Window.partitionBy("amfi_code").orderBy(F.col("weight_pct").desc(), "stock_symbol", "portfolio_date")
    ranked = holdings.withColumn("holding_rank", F.row_number().over(w).cast("int")).where(F.col("holding_rank") <= k)
    ranked = ranked.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner")
    return ranked.select(
        "amfi_code", "scheme_name", "stock_symbol", "stock_name", "sector", "weight_pct", "portfolio_date", "holding_rank"
    )


def transactions_by_gender_age(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per (gender, age group)."""
    return _amount_summary(tx, ["gender", "age_group"]).orderBy("gender", F.col("total_amount_inr").desc())


def benchmark_beaters(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Funds whose reported 3-year return strictly beats their benchmark's."""
    perf = performance.select("amfi_code", "return_3yr_pct", "benchmark_3yr_pct")
    joined = perf.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner")
    beat = joined.where(F.col("return_3yr_pct") > F.col("benchmark_3yr_pct"))
    return beat.select(
        "amfi_code", "scheme_name", "return_3yr_pct", "benchmark_3yr_pct",
        F.round(F.col("return_3yr_pct") - F.col("benchmark_3yr_pct"), 2).alias("outperformance_pct"),
    ).orderBy(F.col("outperformance_pct").desc())


def preferred_payment_mode(tx: DataFrame) -> DataFrame:
    """Most frequent payment mode per state by count; ties by mode, null last."""
    counts = tx.groupBy("state", "payment_mode").agg(F.count(F.lit(1)).alias("transaction_count"))
    w = Window.partitionBy("state").orderBy(F.col("transaction_count").desc(), F.col("payment_mode").asc_nulls_last())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "state", "payment_mode", "transaction_count"
    )


# DuckDB statements of the same reports, over the cleaned tables.
TOP_FUNDS_BY_AUM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code) AS INTEGER) AS rank,
       p.amfi_code, f.scheme_name, f.fund_house, p.aum_crore
FROM clean_scheme_performance p JOIN clean_fund_master f ON f.amfi_code = p.amfi_code
ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code LIMIT 5
"""

MONTHLY_AVERAGE_NAV_SQL = """
SELECT f.scheme_name, CAST(year(n.date) AS INTEGER) AS year, CAST(month(n.date) AS INTEGER) AS month,
       round(avg(n.nav), 4) AS avg_nav
FROM clean_nav_history n JOIN clean_fund_master f ON f.amfi_code = n.amfi_code
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3 LIMIT 20
"""

SIP_YOY_GROWTH_SQL = """
SELECT c.month AS current_month, c.sip_inflow_crore AS current_inflow_cr,
       p.month AS previous_year_month, p.sip_inflow_crore AS previous_inflow_cr,
       CASE WHEN p.sip_inflow_crore = 0 THEN NULL
            ELSE round(100 * (c.sip_inflow_crore - p.sip_inflow_crore) / p.sip_inflow_crore, 2) END AS calculated_yoy_growth_pct,
       c.yoy_growth_pct AS reported_yoy_growth_pct
FROM clean_sip_inflows c JOIN clean_sip_inflows p
  ON p.month = strftime(strptime(c.month, '%Y-%m') - INTERVAL 1 YEAR, '%Y-%m')
"""

TOP_HOLDINGS_SQL = """
SELECT amfi_code, scheme_name, stock_symbol, stock_name, sector, weight_pct, portfolio_date, holding_rank FROM (
    SELECT h.*, f.scheme_name,
           CAST(row_number() OVER (PARTITION BY h.amfi_code ORDER BY h.weight_pct DESC, h.stock_symbol, h.portfolio_date) AS INTEGER) AS holding_rank
    FROM clean_portfolio_holdings h JOIN clean_fund_master f ON f.amfi_code = h.amfi_code
) WHERE holding_rank <= 3
"""

PREFERRED_PAYMENT_MODE_SQL = """
SELECT state, payment_mode, transaction_count FROM (
    SELECT state, payment_mode, count(*) AS transaction_count,
           row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, payment_mode ASC NULLS LAST) AS r
    FROM clean_investor_transactions GROUP BY state, payment_mode
) WHERE r = 1
"""
