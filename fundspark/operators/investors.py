"""Investor cohorts and SIP continuity.

One investor (or one fund) may carry a large share of all transactions, so
every job here first reduces rows with a partial aggregation on a compound
key — (investor, fund) or (investor, day) — before any exchange keyed by
investor alone. After that reduction an investor's rows are bounded by the
number of funds or calendar days, not by how many transactions they made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import attach_row

CRORE = 1e7


def first_transaction_year(tx: DataFrame) -> DataFrame:
    """(investor_id, cohort_year): year of the investor's earliest valid date."""
    per_pair = tx.groupBy("investor_id", "amfi_code").agg(F.min("transaction_date").alias("_d"))
    return per_pair.groupBy("investor_id").agg(F.year(F.min("_d")).alias("cohort_year"))


def investor_cohort_tags(tx: DataFrame) -> DataFrame:
    """Every transaction with its investor's cohort year (null if no valid date)."""
    cohorts = first_transaction_year(tx)
    return tx.join(cohorts, "investor_id", "left").select(
        "transaction_id", "investor_id", "transaction_date", "amfi_code", "transaction_type",
        "amount_inr", F.col("cohort_year").cast("int"),
    )


def cohort_summary(tx: DataFrame, funds: DataFrame) -> DataFrame:
    """Per cohort: investors, mean SIP, gross and net invested (crore) and top fund.

    Sums per investor and fund are sent to their investor's cohort once; every figure comes from them.
    """
    t, amt = F.col("transaction_type"), F.col("amount_inr")
    per_pair = tx.where(F.col("investor_id").isNotNull()).groupBy("investor_id", "amfi_code").agg(
        F.min("transaction_date").alias("_d"),
        F.sum(F.when(t == "SIP", amt)).alias("_sip"),
        F.count(F.when(t == "SIP", amt)).alias("_sip_n"),
        F.sum(F.when(t.isin("SIP", "Lumpsum"), amt)).alias("_bought"),
        F.sum(F.when(t == "Redemption", amt)).alias("_redeemed"),
    )
    own = Window.partitionBy("investor_id")
    tagged = per_pair.select(
        "*", F.year(F.min("_d").over(own)).alias("cohort_year"), (F.row_number().over(own.orderBy("amfi_code")) == 1).cast("long").alias("_investors"),
    ).where(F.col("cohort_year").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("_investors", "_sip", "_sip_n", "_bought", "_redeemed")]
    per_fund = tagged.groupBy("cohort_year", "amfi_code").agg(*sums)
    most_bought = F.min(F.when(F.col("_bought").isNotNull(), F.struct(-F.col("_bought"), "amfi_code")))
    cohorts = per_fund.groupBy("cohort_year").agg(*sums, most_bought.alias("_top")).withColumn("amfi_code", F.col("_top.amfi_code"))
    gross = F.coalesce(F.col("_bought"), F.lit(0.0)) / CRORE
    return cohorts.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "left").select(
        F.col("cohort_year").cast("int"),
        F.col("_investors").cast("long").alias("active_investors"),
        F.coalesce(F.try_divide(F.col("_sip"), F.col("_sip_n")), F.lit(0.0)).alias("avg_sip_amount_inr"),
        gross.alias("gross_invested_cr"),
        (gross - F.coalesce(F.col("_redeemed"), F.lit(0.0)) / CRORE).alias("net_invested_cr"),
        F.when(F.col("_top").isNotNull(), F.col("scheme_name")).otherwise(F.lit("N/A")).alias("top_fund"),
    )


def sip_continuity(tx: DataFrame, min_sips: int = 6, max_gap: int = 35) -> DataFrame:
    """Per regular SIP investor: instalments, mean and largest gap in days, at-risk flag.

    Gaps between successive SIP dates across all funds. Repeated days give
    zero gaps, so the mean gap is (last - first) / (n - 1) and the largest
    gap is the largest step between distinct days: both come from the
    per-(investor, day) counts, which bound each investor's window by the
    number of calendar days.
    """
    sips = tx.where((F.col("transaction_type") == "SIP") & F.col("transaction_date").isNotNull())
    days = sips.groupBy("investor_id", "transaction_date").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("investor_id").orderBy("transaction_date")
    steps = days.withColumn("_step", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    per_inv = steps.groupBy("investor_id").agg(
        F.sum("_c").alias("num_sips"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.max("_step").alias("_max_step"),
    )
    eligible = per_inv.where(F.col("num_sips") >= min_sips)
    max_gap_days = F.coalesce(F.col("_max_step"), F.lit(0)).cast("long")
    return eligible.select(
        "investor_id",
        F.col("num_sips").cast("long"),
        F.try_divide(F.datediff("_last", "_first"), F.col("num_sips") - 1).cast("double").alias("avg_gap_days"),
        max_gap_days.alias("max_gap_days"),
        (max_gap_days > max_gap).alias("is_at_risk"),
    )


def sip_continuity_summary(gaps: DataFrame) -> DataFrame:
    """Eligible and at-risk investor counts, at-risk share and mean of mean gaps."""
    agg = gaps.agg(
        F.count(F.lit(1)).alias("eligible_investors"),
        F.count_if(F.col("is_at_risk")).alias("at_risk_investors"),
        F.avg("avg_gap_days").alias("mean_avg_gap_days"),
    )
    return agg.select(
        F.col("eligible_investors").cast("long"),
        F.col("at_risk_investors").cast("long"),
        F.try_divide(100.0 * F.col("at_risk_investors"), F.col("eligible_investors")).alias("at_risk_pct"),
        "mean_avg_gap_days",
    )


def at_risk_investors(gaps: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` at-risk investors by id (a top-k report)."""
    return gaps.where(F.col("is_at_risk")).orderBy("investor_id").limit(n)


def month_index(d) -> Column:
    """Months since year 0 (year * 12 + month - 1), so month arithmetic is integer arithmetic."""
    return F.year(d) * 12 + F.month(d) - 1


def investor_retention_curve(tx: DataFrame, max_months: int = 24) -> DataFrame:
    """Share of each first-year cohort still transacting 0..``max_months`` months on.

    An investor's first month is the month of their earliest dated
    transaction; they are active at offset m if they have any transaction
    in the month m months after it. Only investors whose offset m falls on
    or before the last month of data count in that offset's denominator,
    so recent cohorts are not penalised for months that have not happened.

    Rows are first reduced to distinct (investor, month) pairs with a
    partial aggregation, which bounds every investor by the number of
    months before any exchange keyed by investor alone.
    """
    dated = tx.where(F.col("transaction_date").isNotNull())
    months = dated.select("investor_id", month_index("transaction_date").alias("_m")).distinct()
    firsts = months.groupBy("investor_id").agg(F.min("_m").alias("_first"))
    last = months.agg(F.max("_m").alias("_last"))
    investors = attach_row(firsts, last).select(
        "investor_id", "_first",
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"),
        F.least(F.col("_last") - F.col("_first"), F.lit(max_months)).alias("_seen"),
    )
    eligible = investors.groupBy("cohort_year", "_seen").agg(F.count(F.lit(1)).alias("_n")).select(
        "cohort_year", F.explode(F.sequence(F.lit(0), F.col("_seen"))).alias("months_since_first"), "_n"
    ).groupBy("cohort_year", "months_since_first").agg(F.sum("_n").alias("eligible_investors"))
    active = (
        months.join(investors.select("investor_id", "_first", "cohort_year"), "investor_id", "inner")
        .withColumn("months_since_first", F.col("_m") - F.col("_first"))
        .where(F.col("months_since_first") <= max_months)
        .groupBy("cohort_year", "months_since_first")
        .agg(F.count(F.lit(1)).alias("active_investors"))
    )
    out = eligible.join(active, ["cohort_year", "months_since_first"], "left")
    act = F.coalesce(F.col("active_investors"), F.lit(0)).cast("long")
    return out.select(
        F.col("cohort_year").cast("int"),
        F.col("months_since_first").cast("int"),
        F.col("eligible_investors").cast("long"),
        act.alias("active_investors"),
        (100.0 * act / F.col("eligible_investors")).alias("retention_pct"),
    )


# DuckDB statements of the same results, over the cleaned transactions.
INVESTOR_COHORT_TAGS_SQL = """
SELECT t.transaction_id, t.investor_id, t.transaction_date, t.amfi_code, t.transaction_type, t.amount_inr,
       CAST(year(f.first_date) AS INTEGER) AS cohort_year
FROM clean_investor_transactions t
JOIN (SELECT investor_id, min(transaction_date) AS first_date FROM clean_investor_transactions GROUP BY 1) f
  ON f.investor_id = t.investor_id
"""

COHORT_SUMMARY_SQL = """
WITH tagged AS (
    SELECT t.*, CAST(year(f.first_date) AS INTEGER) AS cohort_year
    FROM clean_investor_transactions t
    JOIN (SELECT investor_id, min(transaction_date) AS first_date FROM clean_investor_transactions GROUP BY 1) f
      ON f.investor_id = t.investor_id
    WHERE f.first_date IS NOT NULL
), per_fund AS (
    SELECT cohort_year, amfi_code, sum(amount_inr) AS bought FROM tagged
    WHERE transaction_type IN ('SIP', 'Lumpsum') GROUP BY 1, 2
), top AS (
    SELECT cohort_year, amfi_code FROM (
        SELECT *, row_number() OVER (PARTITION BY cohort_year ORDER BY bought DESC, amfi_code) AS r FROM per_fund
    ) WHERE r = 1
)
SELECT c.cohort_year, count(DISTINCT c.investor_id) AS active_investors,
       coalesce(avg(c.amount_inr) FILTER (WHERE c.transaction_type = 'SIP'), 0) AS avg_sip_amount_inr,
       coalesce(sum(c.amount_inr) FILTER (WHERE c.transaction_type IN ('SIP', 'Lumpsum')), 0) / 1e7 AS gross_invested_cr,
       coalesce(sum(c.amount_inr) FILTER (WHERE c.transaction_type IN ('SIP', 'Lumpsum')), 0) / 1e7
         - coalesce(sum(c.amount_inr) FILTER (WHERE c.transaction_type = 'Redemption'), 0) / 1e7 AS net_invested_cr,
       CASE WHEN any_value(tp.amfi_code) IS NULL THEN 'N/A' ELSE any_value(fm.scheme_name) END AS top_fund
FROM tagged c
LEFT JOIN top tp ON tp.cohort_year = c.cohort_year
LEFT JOIN clean_fund_master fm ON fm.amfi_code = tp.amfi_code
GROUP BY c.cohort_year
"""

SIP_CONTINUITY_SQL = """
sip_continuity AS (
    WITH s AS (
        SELECT investor_id, transaction_date,
               transaction_date - lag(transaction_date) OVER (PARTITION BY investor_id ORDER BY transaction_date) AS gap
        FROM clean_investor_transactions WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL
    )
    SELECT investor_id, count(*) AS num_sips, avg(gap) AS avg_gap_days, CAST(max(gap) AS BIGINT) AS max_gap_days,
           max(gap) > 35 AS is_at_risk
    FROM s GROUP BY investor_id HAVING count(*) >= 6
)"""

INVESTOR_RETENTION_CURVE_SQL = """
WITH months AS (
    SELECT DISTINCT investor_id, year(transaction_date) * 12 + month(transaction_date) - 1 AS m
    FROM clean_investor_transactions WHERE transaction_date IS NOT NULL
), firsts AS (
    SELECT investor_id, min(m) AS first_m FROM months GROUP BY investor_id
), investors AS (
    SELECT investor_id, first_m, CAST(floor(first_m / 12) AS INTEGER) AS cohort_year,
           (SELECT max(m) FROM months) - first_m AS seen
    FROM firsts
), offsets AS (
    SELECT i.cohort_year, CAST(o.k AS INTEGER) AS months_since_first, count(*) AS eligible_investors
    FROM investors i, range(0, 25) AS o(k)
    WHERE o.k <= i.seen
    GROUP BY 1, 2
), active AS (
    SELECT i.cohort_year, CAST(m.m - i.first_m AS INTEGER) AS months_since_first, count(*) AS active_investors
    FROM months m JOIN investors i USING (investor_id)
    WHERE m.m - i.first_m <= 24
    GROUP BY 1, 2
)
SELECT o.cohort_year, o.months_since_first, CAST(o.eligible_investors AS BIGINT) AS eligible_investors,
       CAST(coalesce(a.active_investors, 0) AS BIGINT) AS active_investors,
       100.0 * coalesce(a.active_investors, 0) / o.eligible_investors AS retention_pct
FROM offsets o LEFT JOIN active a USING (cohort_year, months_since_first)
"""
