"""Exploratory tables: the data behind the exploratory charts.

Shares of a whole are computed against a scalar subquery of the grand
total (one extra aggregate), never against an unpartitioned window over the
fact table. Box-plot statistics use the exact distributed quantiles of
:func:`fundspark.functions.ordering.exact_quantiles`, which never gather a
group into one task, so an age group holding most transactions is fine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import join_null_safe
from fundspark.functions.ordering import grouped_histogram, quantiles_from_histogram

# Market periods highlighted on the NAV chart: (label, first day, last day).
SHADED_PERIODS = (
    ("period_1", "2023-04-01", "2023-12-31"),
    ("period_2", "2024-05-01", "2024-06-15"),
)

YEAR_END_YEARS = (2022, 2023, 2024, 2025)


def share_of_total(df: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """Add ``name`` = 100 * value / sum(value) over all rows.

    ``df`` is a report of few grouped rows, so the total is a window over them
    and the data below is read once.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(100.0 * F.col(value), total))


def nav_trends(nav: DataFrame, funds: DataFrame, periods: Sequence[tuple[str, str, str]] = SHADED_PERIODS) -> DataFrame:
    """Named NAV series with a label for the highlighted market periods."""
    label = None
    for name, lo, hi in periods:
        cond = F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    joined = nav.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner")
    return joined.select("amfi_code", "scheme_name", "date", "nav", label.alias("shaded_period"))


def risk_return_profile(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Reported 3-year return, volatility and AUM per fund (repeats kept)."""
    joined = performance.select("amfi_code", "return_3yr_pct", "std_dev_ann_pct", "aum_crore").join(
        funds.select("amfi_code", "scheme_name", "category"), "amfi_code", "inner"
    )
    return joined.select("amfi_code", "scheme_name", "category", "return_3yr_pct", "std_dev_ann_pct", "aum_crore")


def year_end_aum(aum: DataFrame, years: Sequence[int] = YEAR_END_YEARS) -> DataFrame:
    """Mean AUM per fund house on exactly 31 December of each chosen year."""
    ye = aum.where(
        (F.month("date") == 12) & (F.dayofmonth("date") == 31) & F.year("date").isin(list(years))
    )
    return ye.groupBy(F.year("date").cast("int").alias("year"), "fund_house").agg(
        F.avg("aum_lakh_crore").alias("aum_lakh_crore")
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group (null group kept)."""
    hist = grouped_histogram(df, [group], value)
    q = quantiles_from_histogram(hist, [group], value, [0.25, 0.5, 0.75]).select(
        group, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    counts = hist.select(group, value, F.col("_cnt").alias("_c"))
    fenced = join_null_safe(counts, q.select(group, "_lo", "_hi"), [group])
    v = F.col(value)
    tails = fenced.groupBy(group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_c")).otherwise(0)).alias("outlier_count"),
    )
    out = join_null_safe(q, tails, [group])
    return out.select(
        group, F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outlier_count").cast("long"),
    )


def category_return_spread(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Box statistics of reported 3-year return per fund-master category."""
    joined = performance.select("amfi_code", "return_3yr_pct").join(funds.select("amfi_code", "category"), "amfi_code", "inner")
    return box_stats(joined, "category", "return_3yr_pct")


def sip_trend(sip: DataFrame) -> DataFrame:
    """Monthly SIP inflow with its running maximum and all-time-high flags.

    The SIP series has one row per month (a fixed, small table), so an
    ordered window over it is cheap.
    """
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overall = sip.agg(F.max("sip_inflow_crore")).scalar()
    latest_high = sip.where(F.col("sip_inflow_crore") == overall).agg(F.max("month")).scalar()
    out = sip.select("month", "sip_inflow_crore", F.max("sip_inflow_crore").over(run).alias("running_max"))
    return out.select(
        "month", "sip_inflow_crore", "running_max",
        F.coalesce(F.col("sip_inflow_crore") == F.col("running_max"), F.lit(False)).alias("is_all_time_high"),
        F.coalesce(F.col("month") == latest_high, F.lit(False)).alias("is_latest_high"),
    )


def category_inflow_matrix(inflows: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Every (category, month) pair with its summed net inflow, absent cells null.

    A pivot on the month labels (a bounded list: one per calendar month)
    followed by an unpivot yields the full grid without a cross join.
    """
    if months is None:
        rows = inflows.where(F.col("month").isNotNull()).select("month").distinct().orderBy("month").collect()
        months = [r[0] for r in rows]
    months = list(months)
    wide = inflows.groupBy("category").pivot("month", months).agg(F.sum("net_inflow_crore"))
    if not months:
        return wide.select("category", F.lit(None).cast("string").alias("month"),
                           F.lit(None).cast("double").alias("net_inflow_crore")).where(F.lit(False))
    cells = [F.col(f"`{m}`").alias(m) for m in months]
    return wide.unpivot(["category"], cells, "month", "net_inflow_crore")


def folio_trend(folios: DataFrame) -> DataFrame:
    """Total and per-segment folio counts by month, as cleaned."""
    return folios.select(
        "month", "total_folios_crore", "equity_folios_crore", "debt_folios_crore", "hybrid_folios_crore", "others_folios_crore"
    )


def category_inflows_by_year(inflows: DataFrame) -> DataFrame:
    """Net inflow per category and calendar year (0 when all values are null)."""
    return inflows.groupBy("category", F.split_part(F.col("month"), F.lit("-"), F.lit(1)).alias("year")).agg(
        F.coalesce(F.sum("net_inflow_crore"), F.lit(0.0)).alias("net_inflow_crore")
    )


def category_flow_momentum(inflows: DataFrame) -> DataFrame:
    """Three-month rolling net inflow per category and its change against the prior three months.

    Rows are first summed per (category, month), which bounds each
    category by its number of months before the window. The windows are
    over calendar months (a missing month adds nothing): the rolling sum
    covers the month and the two before it, the prior sum the three
    months before those. ``change_pct`` is relative to the prior sum's
    magnitude, null when that is 0 or absent.
    """
    monthly = (
        inflows.where(F.col("month").isNotNull())
        .groupBy("category", "month")
        .agg(F.sum("net_inflow_crore").alias("net_inflow_crore"))
        .withColumn(
            "_m",
            F.split_part("month", F.lit("-"), F.lit(1)).try_cast("int") * 12
            + F.split_part("month", F.lit("-"), F.lit(2)).try_cast("int"),
        )
    )
    by_month = Window.partitionBy("category").orderBy("_m")
    v = F.col("net_inflow_crore")
    rolling = F.sum(v).over(by_month.rangeBetween(-2, 0))
    prior = F.sum(v).over(by_month.rangeBetween(-5, -3))
    out = monthly.select(
        "category", "month", "net_inflow_crore",
        rolling.alias("rolling_3m_inflow_crore"),
        F.count(v).over(by_month.rangeBetween(-2, 0)).cast("long").alias("months_in_window"),
        prior.alias("prior_3m_inflow_crore"),
    )
    change = F.col("rolling_3m_inflow_crore") - F.col("prior_3m_inflow_crore")
    return out.withColumns(
        {
            "change_vs_prior_crore": change,
            "change_pct": F.try_divide(100.0 * change, F.abs(F.col("prior_3m_inflow_crore"))),
        }
    )


def age_group_share(tx: DataFrame) -> DataFrame:
    """Transaction count and share of all transactions per age group."""
    counts = tx.groupBy("age_group").agg(F.count(F.lit(1)).alias("transaction_count"))
    return share_of_total(counts, "transaction_count")


def sip_amount_spread(tx: DataFrame) -> DataFrame:
    """Box statistics of SIP amounts per age group."""
    return box_stats(tx.where(F.col("transaction_type") == "SIP").select("age_group", "amount_inr"), "age_group", "amount_inr")


def gender_value_share(tx: DataFrame) -> DataFrame:
    """Amount and share of amount per gender, all types."""
    totals = tx.groupBy("gender").agg(F.sum("amount_inr").alias("total_amount"))
    return share_of_total(totals, "total_amount")


def sip_by_state(tx: DataFrame) -> DataFrame:
    """SIP amount per state, largest first."""
    return tx.where(F.col("transaction_type") == "SIP").groupBy("state").agg(
        F.sum("amount_inr").alias("total_sip")
    ).orderBy(F.col("total_sip").desc())


def city_tier_value_share(tx: DataFrame) -> DataFrame:
    """Amount and share per city tier, redemptions included."""
    totals = tx.groupBy("city_tier").agg(F.sum("amount_inr").alias("total_amount"))
    return share_of_total(totals, "total_amount")


def payment_share_by_year(tx: DataFrame) -> DataFrame:
    """Each payment mode's percentage of its year's amount.

    Year totals are a second small aggregate joined back on the year, so
    no window runs over transactions.
    """
    valid = tx.where(F.col("transaction_date").isNotNull() & F.col("payment_mode").isNotNull())
    per_mode = valid.groupBy(F.year("transaction_date").cast("int").alias("year"), "payment_mode").agg(
        F.sum("amount_inr").alias("total_amount")
    )
    per_year = per_mode.groupBy("year").agg(F.sum("total_amount").alias("_year_total"))
    return per_mode.join(per_year, "year", "inner").select(
        "year", "payment_mode", "total_amount", F.try_divide(100.0 * F.col("total_amount"), F.col("_year_total")).alias("share_pct")
    )


NAV_TRENDS_SQL = """
SELECT n.amfi_code, f.scheme_name, n.date, n.nav,
       CASE WHEN n.date BETWEEN DATE '2023-04-01' AND DATE '2023-12-31' THEN 'period_1'
            WHEN n.date BETWEEN DATE '2024-05-01' AND DATE '2024-06-15' THEN 'period_2' END AS shaded_period
FROM clean_nav_history n JOIN clean_fund_master f ON f.amfi_code = n.amfi_code
"""

RISK_RETURN_PROFILE_SQL = """
SELECT p.amfi_code, f.scheme_name, f.category, p.return_3yr_pct, p.std_dev_ann_pct, p.aum_crore
FROM clean_scheme_performance p JOIN clean_fund_master f ON f.amfi_code = p.amfi_code
"""

YEAR_END_AUM_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, fund_house, avg(aum_lakh_crore) AS aum_lakh_crore
FROM clean_house_aum
WHERE month(date) = 12 AND day(date) = 31 AND year(date) IN (2022, 2023, 2024, 2025)
GROUP BY 1, 2
"""


def box_stats_sql(source: str, group: str, value: str) -> str:
    """DuckDB statement of :func:`box_stats` over ``source``."""
    return f"""
WITH v AS (SELECT {group} AS g, {value} AS x FROM {source} WHERE {value} IS NOT NULL),
q AS (
    SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY g
)
SELECT q.g AS {group}, q.n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM q JOIN v ON v.g IS NOT DISTINCT FROM q.g
GROUP BY q.g, q.n, q.q1, q.median, q.q3
"""


CATEGORY_RETURN_SPREAD_SOURCE = """
(SELECT f.category, p.return_3yr_pct FROM clean_scheme_performance p
 JOIN clean_fund_master f ON f.amfi_code = p.amfi_code)
"""

SIP_AMOUNT_SPREAD_SOURCE = """
(SELECT age_group, amount_inr FROM clean_investor_transactions WHERE transaction_type = 'SIP')
"""

SIP_TREND_SQL = """
SELECT month, sip_inflow_crore, running_max,
       coalesce(sip_inflow_crore = running_max, false) AS is_all_time_high,
       coalesce(month = (SELECT max(month) FROM clean_sip_inflows
                         WHERE sip_inflow_crore = (SELECT max(sip_inflow_crore) FROM clean_sip_inflows)), false) AS is_latest_high
FROM (SELECT month, sip_inflow_crore,
             max(sip_inflow_crore) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
      FROM clean_sip_inflows)
"""

CATEGORY_INFLOW_MATRIX_SQL = """
SELECT c.category, m.month, s.net_inflow_crore
FROM (SELECT DISTINCT category FROM clean_category_inflows) c
CROSS JOIN (SELECT DISTINCT month FROM clean_category_inflows WHERE month IS NOT NULL) m
LEFT JOIN (SELECT category, month, sum(net_inflow_crore) AS net_inflow_crore FROM clean_category_inflows GROUP BY 1, 2) s
  ON s.category IS NOT DISTINCT FROM c.category AND s.month = m.month
"""

FOLIO_TREND_SQL = "SELECT * FROM clean_folio_counts"

CATEGORY_INFLOWS_BY_YEAR_SQL = """
SELECT category, split_part(month, '-', 1) AS year, coalesce(sum(net_inflow_crore), 0) AS net_inflow_crore
FROM clean_category_inflows GROUP BY 1, 2
"""

CATEGORY_FLOW_MOMENTUM_SQL = """
WITH monthly AS (
    SELECT category, month, sum(net_inflow_crore) AS net_inflow_crore,
           CAST(split_part(month, '-', 1) AS INTEGER) * 12 + CAST(split_part(month, '-', 2) AS INTEGER) AS m
    FROM clean_category_inflows WHERE month IS NOT NULL GROUP BY 1, 2
), windowed AS (
    SELECT category, month, net_inflow_crore,
           sum(net_inflow_crore) OVER (PARTITION BY category ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
               AS rolling_3m_inflow_crore,
           count(net_inflow_crore) OVER (PARTITION BY category ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
               AS months_in_window,
           sum(net_inflow_crore) OVER (PARTITION BY category ORDER BY m RANGE BETWEEN 5 PRECEDING AND 3 PRECEDING)
               AS prior_3m_inflow_crore
    FROM monthly
)
SELECT *, rolling_3m_inflow_crore - prior_3m_inflow_crore AS change_vs_prior_crore,
       CASE WHEN prior_3m_inflow_crore = 0 THEN NULL
            ELSE 100.0 * (rolling_3m_inflow_crore - prior_3m_inflow_crore) / abs(prior_3m_inflow_crore) END AS change_pct
FROM windowed
"""

AGE_GROUP_SHARE_SQL = """
SELECT age_group, count(*) AS transaction_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clean_investor_transactions GROUP BY age_group
"""

GENDER_VALUE_SHARE_SQL = """
SELECT gender, sum(amount_inr) AS total_amount, 100.0 * sum(amount_inr) / sum(sum(amount_inr)) OVER () AS share_pct
FROM clean_investor_transactions GROUP BY gender
"""

SIP_BY_STATE_SQL = """
SELECT state, sum(amount_inr) AS total_sip FROM clean_investor_transactions
WHERE transaction_type = 'SIP' GROUP BY state
"""

CITY_TIER_VALUE_SHARE_SQL = """
SELECT city_tier, sum(amount_inr) AS total_amount, 100.0 * sum(amount_inr) / sum(sum(amount_inr)) OVER () AS share_pct
FROM clean_investor_transactions GROUP BY city_tier
"""

PAYMENT_SHARE_BY_YEAR_SQL = """
SELECT year, payment_mode, total_amount, 100.0 * total_amount / sum(total_amount) OVER (PARTITION BY year) AS share_pct
FROM (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, payment_mode, sum(amount_inr) AS total_amount
    FROM clean_investor_transactions
    WHERE transaction_date IS NOT NULL AND payment_mode IS NOT NULL
    GROUP BY 1, 2
)
"""
