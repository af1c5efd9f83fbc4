"""Dashboard datasets, including the derivations the page itself performs.

Each function returns one small, display-ready table. Whole-table figures
(latest dates, grand totals) are scalar subqueries that Spark evaluates once
and folds into the plan, so no join against a one-row table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators.explore import share_of_total

TYPES = ("SIP", "Lumpsum", "Redemption")

PERFORMANCE_TABLE_COLUMNS = (
    "amfi_code", "scheme_name", "fund_house", "category", "sub_category", "plan", "risk_category",
    "expense_ratio_pct", "return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct",
    "alpha", "beta", "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct", "aum_crore",
    "morningstar_rating", "risk_grade",
)

# Suffixes removed from scheme names for display, and from house names.
SCHEME_NAME_NOISE = (" - Regular", " - Direct", " - Growth", " Plan")
HOUSE_NAME_NOISE = (" Mutual Fund", " MF")
ELLIPSIS = "…"


def headline_kpis(funds: DataFrame, tx: DataFrame, aum: DataFrame, folios: DataFrame, sip: DataFrame) -> DataFrame:
    """One row of headline figures; each figure is one aggregate over its table."""
    t, amt = F.col("transaction_type"), F.col("amount_inr")
    tx_stats = tx.agg(
        F.count_distinct("investor_id").alias("total_investors"),
        F.count(F.lit(1)).alias("total_transactions"),
        *[F.count_if(t == k).alias(f"{k.lower()}_count") for k in TYPES],
        *[F.coalesce(F.sum(F.when(t == k, amt)), F.lit(0.0)).alias(f"{k.lower()}_total") for k in TYPES],
    )
    latest_aum_date = aum.agg(F.max("date")).scalar()
    schemes = funds.agg(F.count(F.lit(1))).scalar()
    houses = funds.agg(F.count_distinct("fund_house")).scalar()
    total_aum = aum.where(F.col("date") == latest_aum_date).agg(F.sum("aum_crore")).scalar()
    latest_folios = folios.where(F.col("month").isNotNull()).agg(F.max_by("total_folios_crore", "month")).scalar()
    latest_sip = sip.where(F.col("month").isNotNull()).agg(F.max_by("sip_inflow_crore", "month")).scalar()
    return tx_stats.select(
        schemes.cast("long").alias("total_schemes"),
        houses.cast("long").alias("fund_houses"),
        F.col("total_investors").cast("long"),
        F.col("total_transactions").cast("long"),
        F.col("sip_count").cast("long"), "sip_total",
        F.col("lumpsum_count").cast("long"), "lumpsum_total",
        F.col("redemption_count").cast("long"), "redemption_total",
        (F.col("sip_total") + F.col("lumpsum_total")).alias("invested_total"),
        total_aum.alias("total_aum_crore"),
        latest_folios.alias("total_folios_crore"),
        latest_sip.alias("latest_sip_inflow"),
    )


def fund_performance_table(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Fund master joined to reported metrics, best Sharpe first."""
    master = funds.select("amfi_code", "scheme_name", "fund_house", "category", "sub_category", "plan", "risk_category", "expense_ratio_pct")
    perf = performance.select(
        "amfi_code", "return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta",
        "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct", "aum_crore", "morningstar_rating", "risk_grade",
    )
    return master.join(perf, "amfi_code", "inner").select(*PERFORMANCE_TABLE_COLUMNS).orderBy(
        F.col("sharpe_ratio").desc_nulls_last()
    )


def score_band(score: Column) -> Column:
    """excellent >= 75, good >= 55, average >= 35, else below (null is below)."""
    return (
        F.when(score >= 75, "excellent").when(score >= 55, "good").when(score >= 35, "average").otherwise("below")
    )


def scorecard_bands(scorecard: DataFrame) -> DataFrame:
    """Scorecard in percent and 2 places, with a band on the rounded score."""
    def pct(c: str) -> Column:
        return F.round(F.col(c) * 100, 2)

    score = F.round("composite_score", 2)
    return scorecard.select(
        "rank_overall", "amfi_code", "scheme_name", "fund_house", "category", "plan",
        pct("cagr_1yr").alias("cagr_1yr_pct"), pct("cagr_3yr").alias("cagr_3yr_pct"),
        F.round("sharpe_ratio", 2).alias("sharpe_ratio"), F.round("sortino_ratio", 2).alias("sortino_ratio"),
        pct("alpha").alias("alpha_pct"), pct("max_drawdown").alias("max_drawdown_pct"),
        "expense_ratio_pct", score.alias("composite_score"), score_band(score).alias("band"),
    )


def latest_aum_by_house(aum: DataFrame) -> DataFrame:
    """Rows of the table-wide latest date, largest AUM first."""
    latest = aum.agg(F.max("date")).scalar()
    return aum.where(F.col("date") == latest).select("fund_house", "aum_crore", "num_schemes").orderBy(F.col("aum_crore").desc())


def aum_trend(aum: DataFrame) -> DataFrame:
    """Total AUM of all houses per reported date."""
    return aum.groupBy("date").agg(F.sum("aum_crore").alias("total_aum_crore")).orderBy("date")


def top_states(tx: DataFrame, n: int | None = None) -> DataFrame:
    """Count and total amount per state, largest total first; optionally the top ``n``."""
    agg = tx.groupBy("state").agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_inr").alias("total_amount_inr"))
    ordered = agg.orderBy(F.col("total_amount_inr").desc(), F.col("state").asc())
    return ordered.limit(n) if n is not None else ordered


def transaction_type_split(tx: DataFrame) -> DataFrame:
    """Always three rows (SIP, Lumpsum, Redemption) with count, total and share."""
    t, amt = F.col("transaction_type"), F.col("amount_inr")
    one = tx.agg(
        *[F.count_if(t == k).alias(f"n{i}") for i, k in enumerate(TYPES)],
        *[F.coalesce(F.sum(F.when(t == k, amt)), F.lit(0.0)).alias(f"s{i}") for i, k in enumerate(TYPES)],
    )
    stacked = ", ".join(f"'{k}', n{i}, s{i}" for i, k in enumerate(TYPES))
    rows = one.selectExpr(f"stack({len(TYPES)}, {stacked}) AS (transaction_type, transaction_count, total_amount)", "s0 + s1 + s2 AS _all")
    return rows.select(
        "transaction_type", F.col("transaction_count").cast("long"), "total_amount",
        F.try_divide(100.0 * F.col("total_amount"), F.when(F.col("_all") != 0, F.col("_all"))).alias("share_pct"),
    )


def age_group_summary(tx: DataFrame) -> DataFrame:
    """Per age group: count, mean and total amount, SIP total and SIP count."""
    sip = F.col("transaction_type") == "SIP"
    return tx.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("amount_inr").alias("avg_amount"),
        F.sum("amount_inr").alias("total_amount"),
        F.coalesce(F.sum(F.when(sip, F.col("amount_inr"))), F.lit(0.0)).alias("sip_total"),
        F.count_if(sip).cast("long").alias("sip_count"),
    )


def monthly_transactions(tx: DataFrame) -> DataFrame:
    """Per yyyy-MM month: count, total and per-type totals (null date is a null month)."""
    t, amt = F.col("transaction_type"), F.col("amount_inr")
    return tx.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(amt).alias("total_amount"),
        *[F.coalesce(F.sum(F.when(t == k, amt)), F.lit(0.0)).alias(f"{k.lower()}_amount") for k in TYPES],
    ).orderBy("month")


def category_inflow_totals(inflows: DataFrame, n: int | None = None) -> DataFrame:
    """Net inflow per category over all months, largest first; optionally the top ``n``."""
    agg = inflows.groupBy("category").agg(F.sum("net_inflow_crore").alias("net_inflow_crore"))
    ordered = agg.orderBy(F.col("net_inflow_crore").desc_nulls_last(), F.col("category").asc())
    return ordered.limit(n) if n is not None else ordered


def gender_summary(tx: DataFrame) -> DataFrame:
    """Per gender: count, total, mean and share of all transactions."""
    agg = tx.groupBy("gender").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_inr").alias("total_amount"), F.avg("amount_inr").alias("avg_amount")
    )
    return share_of_total(agg, "transaction_count", "count_share_pct")


def city_tier_summary(tx: DataFrame) -> DataFrame:
    """Count and total amount per city tier."""
    return tx.groupBy("city_tier").agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_inr").alias("total_amount"))


def payment_mode_summary(tx: DataFrame) -> DataFrame:
    """Count and total amount per payment mode."""
    return tx.groupBy("payment_mode").agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_inr").alias("total_amount"))


def tail_risk_bands(var: DataFrame) -> DataFrame:
    """VaR and CVaR in percent (4 places) with severity bands, most negative first."""
    v = F.round(F.col("historical_var_95") * 100, 4)
    c = F.round(F.col("historical_cvar_95") * 100, 4)
    out = var.select("amfi_code", "scheme_name", v.alias("var_95_pct"), c.alias("cvar_95_pct"))
    return out.select(
        "amfi_code", "scheme_name", "var_95_pct", "cvar_95_pct",
        F.when(F.col("var_95_pct") < -2, "severe").when(F.col("var_95_pct") < -1, "elevated").otherwise("moderate").alias("var_band"),
        F.when(F.col("cvar_95_pct") < -2.5, "severe").when(F.col("cvar_95_pct") < -1.5, "elevated").otherwise("moderate").alias("cvar_band"),
    ).orderBy("var_95_pct")


def stride_sample(df: DataFrame, key: str, order: str, value: str, step: int) -> DataFrame:
    """Every ``step``-th row of each series (numbered from 0), rounded to 2 places and rebased to 100."""
    w = Window.partitionBy(key).orderBy(order)
    numbered = df.withColumn("_i", F.row_number().over(w) - 1).where(F.col("_i") % step == 0)
    rounded = numbered.withColumn(value, F.round(value, 2))
    base = F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    base = F.when(base == 0, F.lit(1.0)).otherwise(base)
    return rounded.withColumn("rebased", 100.0 * F.col(value) / base).drop("_i")


def sampled_nav_trend(nav: DataFrame, funds: DataFrame, ids: DataFrame, since: str = "2022-01-01", step: int = 5) -> DataFrame:
    """Every ``step``-th NAV point of the chosen funds since ``since``, rebased to 100.

    ``ids`` is a small DataFrame of chosen fund ids (for example the
    scorecard leaders), broadcast into a semi-join.
    """
    chosen = nav.join(F.broadcast(ids.select("amfi_code")), "amfi_code", "left_semi").where(F.col("date") >= F.lit(since).cast("date"))
    named = chosen.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner")
    out = stride_sample(named, "amfi_code", "date", "nav", step)
    return out.select("amfi_code", "scheme_name", "date", "nav", "rebased")


def sampled_index_trend(closes: DataFrame, index: str = "NIFTY50", step: int = 5) -> DataFrame:
    """Every ``step``-th close of one index, rounded and rebased to 100."""
    series = closes.where((F.col("index_name") == index) & F.col("date").isNotNull()).select(
        "index_name", "date", F.col("close_value").alias("value")
    )
    return stride_sample(series, "index_name", "date", "value", step).select("date", "value", "rebased")


def risk_scatter(performance: DataFrame) -> DataFrame:
    """Return/volatility points with bubble sizes; zero or null volatility or return drop."""
    sd, r3 = F.col("std_dev_ann_pct"), F.col("return_3yr_pct")
    kept = performance.where(sd.isNotNull() & (sd != 0) & r3.isNotNull() & (r3 != 0))
    aum = F.coalesce(F.col("aum_crore"), F.lit(0.0))
    sized = F.when(aum == 0, F.lit(1000.0)).otherwise(aum) / 30000.0
    return kept.select(
        "amfi_code",
        F.substring("scheme_name", 1, 30).alias("name"),
        F.round(r3, 2).alias("return_3yr"),
        F.round(sd, 2).alias("std_dev"),
        aum.alias("aum"),
        "category", "risk_grade",
        F.least(F.greatest(sized, F.lit(5.0)), F.lit(22.0)).alias("bubble_size"),
    )


def fund_facets(performance_table: DataFrame) -> DataFrame:
    """Sorted distinct non-null filter values for house, category, plan and risk grade."""
    facets = performance_table.select(
        F.explode(F.array(
            F.struct(F.lit("fund_house").alias("facet"), F.col("fund_house").alias("value")),
            F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
            F.struct(F.lit("plan").alias("facet"), F.col("plan").alias("value")),
            F.struct(F.lit("risk_grade").alias("facet"), F.col("risk_grade").alias("value")),
        )).alias("_f")
    ).select("_f.*")
    keep = F.col("value").isNotNull() & ~((F.col("facet") == "risk_grade") & (F.col("value") == ""))
    return facets.where(keep).distinct().orderBy("facet", "value")


def sip_growth_kpis(sip: DataFrame) -> DataFrame:
    """Latest month's figures and inflow growth from the first month to the latest."""
    s = sip.where(F.col("month").isNotNull())
    agg = s.agg(
        F.max("month").alias("latest_month"),
        F.max_by("sip_inflow_crore", "month").alias("latest_inflow_crore"),
        F.max_by("active_sip_accounts_crore", "month").alias("active_sip_accounts_crore"),
        F.max_by("sip_aum_lakh_crore", "month").alias("sip_aum_lakh_crore"),
        F.min("month").alias("first_month"),
        F.min_by("sip_inflow_crore", "month").alias("_first_inflow"),
    )
    growth = F.try_divide(100.0 * (F.col("latest_inflow_crore") - F.col("_first_inflow")), F.when(F.col("_first_inflow") != 0, F.col("_first_inflow")))
    return agg.select(
        "latest_month", "latest_inflow_crore", "active_sip_accounts_crore", "sip_aum_lakh_crore", "first_month",
        F.round(growth, 1).alias("growth_pct"),
    )


def sip_vs_index(sip: DataFrame, sampled_index: DataFrame) -> DataFrame:
    """Each SIP month with the last sampled index value in or before that month.

    An as-of join done as a union of the two monthly series and a running
    ``last(..., ignorenulls)``; both series have one row per calendar month,
    so the ordered window is bounded by the calendar.
    """
    idx = sampled_index.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(F.max_by("value", "date").alias("_v"))
    months = sip.select("month", "sip_inflow_crore", F.lit(0).alias("_src"), F.lit(None).cast("double").alias("_v"))
    marks = idx.select("month", F.lit(None).cast("double").alias("sip_inflow_crore"), F.lit(1).alias("_src"), "_v")
    both = months.unionByName(marks)
    run = Window.orderBy(F.col("month").asc_nulls_first(), F.col("_src").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = both.withColumn("index_value", F.when(F.col("month").isNotNull(), F.last("_v", ignorenulls=True).over(run)))
    return filled.where(F.col("_src") == 0).select("month", "sip_inflow_crore", "index_value")


def risk_grade_distribution(performance_table: DataFrame) -> DataFrame:
    """Funds per reported risk grade; null or empty grade is 'Unknown'."""
    grade = F.coalesce(F.when(F.col("risk_grade") != "", F.col("risk_grade")), F.lit("Unknown"))
    return performance_table.groupBy(grade.alias("grade")).agg(F.count(F.lit(1)).alias("fund_count"))


def remove_first(c: Column, text: str) -> Column:
    """``c`` with the first occurrence of ``text`` removed (case-sensitive)."""
    pos = F.instr(c, text)
    return F.when(pos > 0, F.concat(F.substring(c, F.lit(1), pos - 1), F.substring(c, pos + len(text), F.lit(1 << 30)))).otherwise(c)


def fund_short_names(funds: DataFrame, width: int = 25) -> DataFrame:
    """Display names: plan/option suffixes removed, cut to ``width`` with an ellipsis."""
    name = F.col("scheme_name")
    for noise in SCHEME_NAME_NOISE:
        name = F.replace(name, F.lit(noise), F.lit(""))
    name = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    short = F.when(F.length(name) > width, F.concat(F.substring(name, 1, width), F.lit(ELLIPSIS))).otherwise(name)
    house = F.col("fund_house")
    for noise in HOUSE_NAME_NOISE:
        house = remove_first(house, noise)
    return funds.select("amfi_code", short.alias("short_name"), house.alias("short_house"))


# DuckDB statements of the same datasets, over the cleaned tables.
TOP_STATES_SQL = """
SELECT state, count(*) AS transaction_count, sum(amount_inr) AS total_amount_inr
FROM clean_investor_transactions GROUP BY state
"""

GENDER_SUMMARY_SQL = """
SELECT gender, count(*) AS transaction_count, sum(amount_inr) AS total_amount, avg(amount_inr) AS avg_amount,
       100.0 * count(*) / sum(count(*)) OVER () AS count_share_pct
FROM clean_investor_transactions GROUP BY gender
"""

CITY_TIER_SUMMARY_SQL = """
SELECT city_tier, count(*) AS transaction_count, sum(amount_inr) AS total_amount
FROM clean_investor_transactions GROUP BY city_tier
"""

PAYMENT_MODE_SUMMARY_SQL = """
SELECT payment_mode, count(*) AS transaction_count, sum(amount_inr) AS total_amount
FROM clean_investor_transactions GROUP BY payment_mode
"""

TRANSACTION_TYPE_SPLIT_SQL = """
WITH t(transaction_type) AS (VALUES ('SIP'), ('Lumpsum'), ('Redemption')),
a AS (SELECT transaction_type, count(*) AS n, sum(amount_inr) AS s FROM clean_investor_transactions GROUP BY 1)
SELECT t.transaction_type, coalesce(a.n, 0) AS transaction_count, coalesce(a.s, 0) AS total_amount,
       CASE WHEN sum(coalesce(a.s, 0)) OVER () = 0 THEN NULL
            ELSE 100.0 * coalesce(a.s, 0) / sum(coalesce(a.s, 0)) OVER () END AS share_pct
FROM t LEFT JOIN a ON a.transaction_type = t.transaction_type
"""

CATEGORY_INFLOW_TOTALS_SQL = """
SELECT category, sum(net_inflow_crore) AS net_inflow_crore FROM clean_category_inflows GROUP BY category
"""

RISK_SCATTER_SQL = """
SELECT amfi_code, substr(scheme_name, 1, 30) AS name, round(return_3yr_pct, 2) AS return_3yr,
       round(std_dev_ann_pct, 2) AS std_dev, coalesce(aum_crore, 0) AS aum, category, risk_grade,
       least(greatest(CASE WHEN coalesce(aum_crore, 0) = 0 THEN 1000.0 ELSE aum_crore END / 30000.0, 5.0), 22.0) AS bubble_size
FROM clean_scheme_performance
WHERE std_dev_ann_pct IS NOT NULL AND std_dev_ann_pct <> 0 AND return_3yr_pct IS NOT NULL AND return_3yr_pct <> 0
"""

FUND_PERFORMANCE_TABLE_SQL = """
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category, f.plan, f.risk_category, f.expense_ratio_pct,
       p.return_1yr_pct, p.return_3yr_pct, p.return_5yr_pct, p.benchmark_3yr_pct, p.alpha, p.beta, p.sharpe_ratio,
       p.sortino_ratio, p.std_dev_ann_pct, p.max_drawdown_pct, p.aum_crore, p.morningstar_rating, p.risk_grade
FROM clean_fund_master f JOIN clean_scheme_performance p ON p.amfi_code = f.amfi_code
"""

RISK_GRADE_DISTRIBUTION_SQL = """
SELECT coalesce(nullif(p.risk_grade, ''), 'Unknown') AS grade, count(*) AS fund_count
FROM clean_fund_master f JOIN clean_scheme_performance p ON p.amfi_code = f.amfi_code GROUP BY 1
"""

SIP_GROWTH_KPIS_SQL = """
SELECT max(month) AS latest_month, arg_max(sip_inflow_crore, month) AS latest_inflow_crore,
       arg_max(active_sip_accounts_crore, month) AS active_sip_accounts_crore,
       arg_max(sip_aum_lakh_crore, month) AS sip_aum_lakh_crore, min(month) AS first_month,
       CASE WHEN arg_min(sip_inflow_crore, month) = 0 THEN NULL
            ELSE round(100.0 * (arg_max(sip_inflow_crore, month) - arg_min(sip_inflow_crore, month)) / arg_min(sip_inflow_crore, month), 1) END AS growth_pct
FROM clean_sip_inflows WHERE month IS NOT NULL
"""

TAIL_RISK_BANDS_SQL = """
SELECT amfi_code, scheme_name, v AS var_95_pct, c AS cvar_95_pct,
       CASE WHEN v < -2 THEN 'severe' WHEN v < -1 THEN 'elevated' ELSE 'moderate' END AS var_band,
       CASE WHEN c < -2.5 THEN 'severe' WHEN c < -1.5 THEN 'elevated' ELSE 'moderate' END AS cvar_band
FROM (SELECT amfi_code, scheme_name, round(historical_var_95 * 100, 4) AS v, round(historical_cvar_95 * 100, 4) AS c
      FROM fund_var_cvar)
"""

SCORECARD_BANDS_SQL = """
SELECT rank_overall, amfi_code, scheme_name, fund_house, category, plan,
       round(cagr_1yr * 100, 2) AS cagr_1yr_pct, round(cagr_3yr * 100, 2) AS cagr_3yr_pct,
       round(sharpe_ratio, 2) AS sharpe_ratio, round(sortino_ratio, 2) AS sortino_ratio,
       round(alpha * 100, 2) AS alpha_pct, round(max_drawdown * 100, 2) AS max_drawdown_pct, expense_ratio_pct,
       round(composite_score, 2) AS composite_score,
       CASE WHEN round(composite_score, 2) >= 75 THEN 'excellent' WHEN round(composite_score, 2) >= 55 THEN 'good'
            WHEN round(composite_score, 2) >= 35 THEN 'average' ELSE 'below' END AS band
FROM fund_scorecard
"""

HEADLINE_KPIS_SQL = """
WITH t AS (
    SELECT count(DISTINCT investor_id) AS total_investors, count(*) AS total_transactions,
           count(*) FILTER (WHERE transaction_type = 'SIP') AS sip_count,
           coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0) AS sip_total,
           count(*) FILTER (WHERE transaction_type = 'Lumpsum') AS lumpsum_count,
           coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Lumpsum'), 0) AS lumpsum_total,
           count(*) FILTER (WHERE transaction_type = 'Redemption') AS redemption_count,
           coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS redemption_total
    FROM clean_investor_transactions
)
SELECT (SELECT count(*) FROM clean_fund_master) AS total_schemes,
       (SELECT count(DISTINCT fund_house) FROM clean_fund_master) AS fund_houses,
       total_investors, total_transactions, sip_count, sip_total, lumpsum_count, lumpsum_total,
       redemption_count, redemption_total, sip_total + lumpsum_total AS invested_total,
       (SELECT sum(aum_crore) FROM clean_house_aum WHERE date = (SELECT max(date) FROM clean_house_aum)) AS total_aum_crore,
       (SELECT arg_max(total_folios_crore, month) FROM clean_folio_counts WHERE month IS NOT NULL) AS total_folios_crore,
       (SELECT arg_max(sip_inflow_crore, month) FROM clean_sip_inflows WHERE month IS NOT NULL) AS latest_sip_inflow
FROM t
"""

FUND_FACETS_SQL = """
SELECT DISTINCT facet, value FROM (
    SELECT 'fund_house' AS facet, f.fund_house AS value FROM clean_fund_master f JOIN clean_scheme_performance p USING (amfi_code)
    UNION ALL SELECT 'category', f.category FROM clean_fund_master f JOIN clean_scheme_performance p USING (amfi_code)
    UNION ALL SELECT 'plan', f.plan FROM clean_fund_master f JOIN clean_scheme_performance p USING (amfi_code)
    UNION ALL SELECT 'risk_grade', p.risk_grade FROM clean_fund_master f JOIN clean_scheme_performance p USING (amfi_code)
) WHERE value IS NOT NULL AND NOT (facet = 'risk_grade' AND value = '')
"""

SAMPLED_INDEX_TREND_SQL = """
sampled_index_trend AS (
    SELECT date, value, 100.0 * value / CASE WHEN first_value(value) OVER (ORDER BY i) = 0 THEN 1
                                             ELSE first_value(value) OVER (ORDER BY i) END AS rebased
    FROM (
        SELECT date, CAST(round(CAST(close_value AS DECIMAL(38, 12)), 2) AS DOUBLE) AS value, row_number() OVER (ORDER BY date) - 1 AS i
        FROM clean_benchmark_closes WHERE index_name = 'NIFTY50' AND date IS NOT NULL
    ) WHERE i % 5 = 0
)"""

SIP_VS_INDEX_SQL = """
WITH m AS (SELECT strftime(date, '%Y-%m') AS month, arg_max(value, date) AS v FROM sampled_index_trend GROUP BY 1)
SELECT s.month, s.sip_inflow_crore,
       (SELECT arg_max(m.v, m.month) FROM m WHERE m.month <= s.month) AS index_value
FROM clean_sip_inflows s
"""

FUND_SHORT_NAMES_SQL = """
SELECT amfi_code,
       CASE WHEN length(n) > 25 THEN substr(n, 1, 25) || '…' ELSE n END AS short_name,
       CASE WHEN position(' MF' IN h1) > 0
            THEN substr(h1, 1, position(' MF' IN h1) - 1) || substr(h1, position(' MF' IN h1) + 3) ELSE h1 END AS short_house
FROM (
    SELECT amfi_code,
           trim(replace(replace(replace(replace(scheme_name, ' - Regular', ''), ' - Direct', ''), ' - Growth', ''), ' Plan', '')) AS n,
           CASE WHEN position(' Mutual Fund' IN fund_house) > 0
                THEN substr(fund_house, 1, position(' Mutual Fund' IN fund_house) - 1)
                     || substr(fund_house, position(' Mutual Fund' IN fund_house) + 12)
                ELSE fund_house END AS h1
    FROM clean_fund_master
)
"""

SAMPLED_NAV_TREND_SQL = """
WITH chosen AS (
    SELECT n.amfi_code, f.scheme_name, n.date, CAST(round(CAST(n.nav AS DECIMAL(38, 12)), 2) AS DOUBLE) AS nav,
           row_number() OVER (PARTITION BY n.amfi_code ORDER BY n.date) - 1 AS i
    FROM clean_nav_history n JOIN clean_fund_master f ON f.amfi_code = n.amfi_code
    WHERE n.amfi_code IN (SELECT amfi_code FROM fund_scorecard WHERE rank_overall <= 5) AND n.date >= DATE '2022-01-01'
), kept AS (SELECT * FROM chosen WHERE i % 5 = 0)
SELECT amfi_code, scheme_name, date, nav,
       100.0 * nav / CASE WHEN first_value(nav) OVER (PARTITION BY amfi_code ORDER BY date) = 0 THEN 1
                          ELSE first_value(nav) OVER (PARTITION BY amfi_code ORDER BY date) END AS rebased
FROM kept
"""
