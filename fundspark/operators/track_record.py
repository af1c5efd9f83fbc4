"""How funds did over every one-year holding period, and whether reported figures agree with prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.columns import WHITE_SPACE, safe_ratio
from fundspark.functions.joins import attach_row

# Reported column, the computed measure that it should equal, and the factor between them.
AUDITED_METRICS = (
    ("return_1yr_pct", "cagr_1yr", 100), ("return_3yr_pct", "cagr_3yr", 100), ("return_5yr_pct", "cagr_5yr_max", 100),
    ("alpha", "alpha", 100), ("beta", "beta", 1), ("sharpe_ratio", "sharpe_ratio", 1),
    ("sortino_ratio", "sortino_ratio", 1), ("max_drawdown_pct", "max_drawdown", 100),
)


def year_change(value: str, series: str) -> Column:
    """Change over one calendar year, in a series with a row for every day.

    Without gaps, the day a year earlier is 365 or 366 rows back, so no
    self-join is needed. 29 February is compared with 28 February.
    """
    rows = Window.partitionBy(series).orderBy("date")
    common = F.datediff("date", F.add_months("date", -12)) == 365
    earlier = F.when(common, F.lag(value, 365).over(rows)).otherwise(F.lag(value, 366).over(rows))
    return safe_ratio(F.col(value), earlier) - 1


def daily_levels(closes: DataFrame, until: DataFrame) -> DataFrame:
    """Every index's latest close on each day from its first close to the one date in ``until``."""
    days = closes.where(F.col("date").isNotNull()).groupBy("index_name", "date").agg(F.max("close_value").alias("level"))
    following = F.lead("date").over(Window.partitionBy("index_name").orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.greatest("date", "_until"))
    spans = attach_row(days, until.toDF("_until")).withColumn("_last", last)
    return spans.select("index_name", F.explode(F.sequence("date", "_last")).alias("date"), "level")


def rolling_return_record(nav: DataFrame, funds: DataFrame, closes: DataFrame) -> DataFrame:
    """One-year returns of each fund over all start days, against the index that the fund names.

    ``nav`` has a row for every fund and calendar day. A fund names its index
    with spaces and a closing 'TRI' (total return index).
    """
    stated = F.regexp_replace(F.translate("benchmark", WHITE_SPACE, ""), "TRI$", "")
    indices = closes.select("index_name").where(F.col("index_name").isNotNull()).distinct()
    named = funds.select("amfi_code", "scheme_name", stated.alias("index_name")).join(
        indices.withColumn("_known", F.lit(True)), "index_name", "left"
    ).select("amfi_code", "scheme_name", F.when(F.col("_known"), F.col("index_name")).alias("index_name"))
    levels = daily_levels(closes, nav.agg(F.max("date")))
    index_returns = levels.select("index_name", "date", year_change("level", "index_name").alias("index_return"))
    windows = nav.select("amfi_code", "date", year_change("nav", "amfi_code").alias("fund_return")).where(F.col("fund_return").isNotNull())
    own, index = F.col("fund_return"), F.col("index_return")
    return windows.join(named, "amfi_code").join(index_returns, ["index_name", "date"], "left").groupBy(
        "amfi_code", "scheme_name", "index_name"
    ).agg(
        F.count(F.lit(1)).alias("windows"), F.min(own).alias("worst_return"), F.avg(own).alias("mean_return"),
        F.max(own).alias("best_return"), F.avg((own < 0).cast("int")).alias("loss_share"),
        F.avg((own > index).cast("int")).alias("beat_share"),
    )


def reported_metric_audit(performance: DataFrame, funds: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each reported figure beside the one computed from prices, one row per metric.

    ``metrics`` has one row per fund. Reported rows that repeat stay repeated;
    funds that the master does not know are left out.
    """
    computed = metrics.select("amfi_code", *[(F.col(c) * k).alias(f"_{name}") for name, c, k in AUDITED_METRICS])
    known = performance.drop("scheme_name").join(funds.select("amfi_code", "scheme_name"), "amfi_code")
    pairs = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("reported"), F.col(f"_{name}").alias("computed"))
        for name, _, _ in AUDITED_METRICS
    ])
    rows = known.join(computed, "amfi_code", "left").select("amfi_code", "scheme_name", F.inline(pairs))
    return rows.withColumn("difference", F.col("reported") - F.col("computed"))


ROLLING_RETURN_RECORD_SQL = """
WITH levels AS (
    SELECT index_name, date, max(close_value) AS level FROM clean_benchmark_closes WHERE date IS NOT NULL GROUP BY 1, 2
), named AS (
    SELECT f.amfi_code, f.scheme_name, i.index_name FROM clean_fund_master f
    LEFT JOIN (SELECT DISTINCT index_name FROM levels) i
      ON i.index_name = regexp_replace(regexp_replace(f.benchmark, '\\s', '', 'g'), 'TRI$', '')
), windows AS (
    SELECT n.amfi_code, d.scheme_name, d.index_name, n.date, e.date AS earlier, n.nav / e.nav - 1 AS fund_return
    FROM clean_nav_history n JOIN clean_nav_history e
      ON e.amfi_code = n.amfi_code AND e.date = CAST(n.date - INTERVAL 1 YEAR AS DATE)
    JOIN named d ON d.amfi_code = n.amfi_code
), compared AS (
    SELECT w.*, a.level / nullif(b.level, 0) - 1 AS index_return FROM windows w
    ASOF LEFT JOIN levels a ON a.index_name = w.index_name AND a.date <= w.date
    ASOF LEFT JOIN levels b ON b.index_name = w.index_name AND b.date <= w.earlier
)
SELECT amfi_code, scheme_name, index_name, count(*) AS windows, min(fund_return) AS worst_return,
       avg(fund_return) AS mean_return, max(fund_return) AS best_return,
       avg(CAST(fund_return < 0 AS INTEGER)) AS loss_share, avg(CAST(fund_return > index_return AS INTEGER)) AS beat_share
FROM compared GROUP BY amfi_code, scheme_name, index_name"""

REPORTED_METRIC_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT p.amfi_code, f.scheme_name, '{name}' AS metric, p.{name} AS reported, {factor} * c.{measure} AS computed,
       p.{name} - {factor} * c.{measure} AS difference
FROM clean_scheme_performance p JOIN clean_fund_master f ON f.amfi_code = p.amfi_code
LEFT JOIN {table} c ON c.amfi_code = p.amfi_code"""
    for (name, measure, factor), table in zip(
        AUDITED_METRICS, ("fund_cagr",) * 3 + ("fund_alpha_beta",) * 2 + ("fund_sharpe_sortino",) * 2 + ("max_drawdown",))
)
