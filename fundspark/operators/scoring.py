"""Fund scorecard, its leaders and the views built on them, and recommendations.

The scorecard ranks one row per fund. Percentile scores use
:func:`fundspark.functions.ordering.average_rank` and the overall rank uses
:func:`fundspark.functions.ordering.global_row_number`, so even a very large
fund universe is ranked with range shuffles, never in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import attach_row
from fundspark.functions.ordering import average_rank, global_row_number
from fundspark.operators.returns import benchmark_returns
from fundspark.session import reliable_checkpoint

# Scorecard weights and directions: (metric, weight, higher value scores higher).
SCORE_WEIGHTS = (
    ("cagr_3yr", 0.30, True),
    ("sharpe_ratio", 0.25, True),
    ("alpha", 0.20, True),
    ("expense_ratio_pct", 0.15, False),
    ("max_drawdown", 0.10, True),
)

SCORECARD_COLUMNS = (
    "rank_overall", "amfi_code", "scheme_name", "fund_house", "category", "plan", "cagr_1yr",
    "cagr_3yr", "cagr_5yr_max", "sharpe_ratio", "sortino_ratio", "alpha", "beta", "max_drawdown",
    "expense_ratio_pct", "composite_score", "worst_drawdown_peak", "worst_drawdown_trough",
    "worst_drawdown_recovery",
)

# Risk appetite -> the fund master's risk categories it admits.
RISK_APPETITES = {
    "low": ("Low",),
    "moderate": ("Moderate", "Moderately High"),
    "high": ("High", "Very High"),
}


def percentile_scores(df: DataFrame, key: str, metrics: Sequence[tuple[str, bool]], groups: Sequence[str] = ()) -> DataFrame:
    """100 * average rank / non-null count for each metric, one row per ``groups`` and ``key``.

    All metrics are ranked in one pass: they are unpivoted to
    (key, metric, value), ranked within ``groups`` and ``metric``, and pivoted back.
    Descending metrics are negated so every rank is ascending.
    """
    stacked = None
    for name, ascending in metrics:
        v = F.col(name) if ascending else -F.col(name)
        part = df.select(*groups, key, F.lit(name).alias("_metric"), v.cast("double").alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = average_rank(stacked, "_value", "_rank", groups=[*groups, "_metric"], count_name="_count")
    ranked = ranked.withColumn("_score", 100.0 * F.col("_rank") / F.col("_count"))
    return ranked.groupBy(*groups, key).agg(
        *[F.max(F.when(F.col("_metric") == name, F.col("_score"))).alias(f"{name}_score") for name, _ in metrics]
    )


def weighted_score(weights: Sequence[tuple[str, float, bool]]) -> Column:
    """Weighted sum of the percentile scores; null if any of them is null."""
    first, *rest = [F.lit(w) * F.col(f"{m}_score") for m, w, _ in weights]
    return sum(rest, first)


def fund_scorecard(
    funds: DataFrame,
    metrics: DataFrame,
    weights: Sequence[tuple[str, float, bool]] = SCORE_WEIGHTS,
) -> DataFrame:
    """Composite weighted percentile score and 1..n rank of every fund.

    ``metrics`` is one row per fund present in NAV (see
    :func:`fundspark.operators.risk.fund_metrics`); only funds in both it
    and the fund master are scored. A null metric nulls the score, which
    ranks last; ties rank by ``amfi_code``.
    """
    base = funds.select("amfi_code", "scheme_name", "fund_house", "category", "plan", "expense_ratio_pct")
    # One row per fund: stored once so the NAV plan behind the metrics runs
    # once, however many times the ranking steps read it.
    joined = reliable_checkpoint(base.join(metrics, "amfi_code", "inner"))
    scores = percentile_scores(joined, "amfi_code", [(m, asc) for m, _, asc in weights])
    scored = joined.join(scores, "amfi_code", "left").withColumn("composite_score", weighted_score(weights))
    ranked = global_row_number(
        scored, [F.col("composite_score").desc_nulls_last(), F.col("amfi_code").asc()], "rank_overall"
    )
    return ranked.select(*SCORECARD_COLUMNS)


def scorecard_leaders(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """Scorecard rows with ``rank_overall`` <= n."""
    return scorecard.where(F.col("rank_overall") <= n)


def leading_ids(scorecard: DataFrame, n: int = 5) -> DataFrame:
    """Fund ids of the top ``n`` ranks (n rows, safe to broadcast)."""
    return scorecard.where(F.col("rank_overall") <= n).select("amfi_code", "scheme_name")


def in_trailing_window(df: DataFrame, nav: DataFrame, years: int = 3) -> DataFrame:
    """Rows of ``df`` dated in [end - ``years`` years, end], end = latest NAV date.

    The bounds are one broadcast row, computed once.
    """
    end = F.max("date")
    bounds = nav.agg(F.add_months(end, -12 * years).alias("_start"), end.alias("_stop"))
    kept = attach_row(df, bounds).where(F.col("date").between(F.col("_start"), F.col("_stop")))
    return kept.drop("_start", "_stop")


def rebased_growth(
    nav: DataFrame, closes: DataFrame, leaders: DataFrame, indices: Sequence[str] = ("NIFTY50", "NIFTY100"), years: int = 3
) -> DataFrame:
    """100 * value / first value in the window, for the leading funds and the indices."""
    chosen = nav.join(F.broadcast(leaders.select("amfi_code")), "amfi_code", "left_semi")
    funds = in_trailing_window(chosen, nav, years).select(
        F.col("amfi_code").cast("string").alias("series"), "date", F.col("nav").alias("value")
    )
    idx = in_trailing_window(closes.where(F.col("index_name").isin(list(indices))), nav, years).select(
        F.col("index_name").alias("series"), "date", F.col("close_value").alias("value")
    )
    both = funds.unionByName(idx)
    first = F.first("value").over(Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return both.select("series", "date", "value", (100.0 * F.col("value") / first).alias("rebased"))


def tracking_error(
    nav: DataFrame, closes: DataFrame, leaders: DataFrame, index: str = "NIFTY100", years: int = 3, periods: int = 252
) -> DataFrame:
    """Annualised deviation of (fund return - index return) over the window.

    Fund returns are computed on the windowed NAV only, so the window's first
    row has none; index returns come from the index's full history.
    """
    inside = in_trailing_window(nav.join(F.broadcast(leaders.select("amfi_code")), "amfi_code", "left_semi"), nav, years)
    prev = F.lag("nav").over(Window.partitionBy("amfi_code").orderBy("date"))
    fund_r = inside.select("amfi_code", "date", (F.try_divide(F.col("nav"), prev) - 1).alias("fund_return"))
    idx = in_trailing_window(benchmark_returns(closes, index), nav, years).select("date", "index_return")
    paired = fund_r.join(F.broadcast(idx), "date", "left")
    diff = F.when(F.col("fund_return").isNotNull() & F.col("index_return").isNotNull(), F.col("fund_return") - F.col("index_return"))
    stats = paired.groupBy("amfi_code").agg(F.count(diff).alias("pairs"), F.stddev_samp(diff).alias("_sd"))
    out = stats.join(leaders.select("amfi_code", "scheme_name"), "amfi_code", "inner")
    return out.select(
        "amfi_code", "scheme_name", F.col("pairs").cast("long"),
        F.when(F.col("pairs") >= 2, F.col("_sd") * math.sqrt(periods)).alias("tracking_error"),
    )


def resolve_appetite(appetite: str) -> tuple[str, ...]:
    """Risk categories for an appetite (stripped, case-insensitive); unknown raises."""
    key = (appetite or "").strip().lower()
    if key not in RISK_APPETITES:
        raise ValueError(f"unknown risk appetite {appetite!r}; expected one of {sorted(RISK_APPETITES)}")
    return RISK_APPETITES[key]


def recommend_funds(funds: DataFrame, performance: DataFrame, appetite: str, k: int = 3) -> DataFrame:
    """Top ``k`` funds by reported Sharpe ratio within the appetite's risk categories."""
    categories = resolve_appetite(appetite)
    eligible = funds.where(F.col("risk_category").isin(list(categories))).select(
        "amfi_code", "scheme_name", "risk_category"
    )
    joined = eligible.join(performance.select("amfi_code", "sharpe_ratio"), "amfi_code", "inner")
    order = [F.col("sharpe_ratio").desc_nulls_last(), F.col("amfi_code").asc()]
    top = joined.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "amfi_code", "scheme_name", "risk_category", "sharpe_ratio",
    )


# Scorecard over the per-fund measures; percentile score = 100 * average rank / non-null count.
FUND_SCORECARD_SQL = """
fund_scorecard AS (
    WITH base AS (
        SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.plan, f.expense_ratio_pct,
               c.cagr_1yr, c.cagr_3yr, c.cagr_5yr_max, s.sharpe_ratio, s.sortino_ratio,
               a.alpha, a.beta, d.max_drawdown, d.worst_drawdown_peak, d.worst_drawdown_trough,
               d.worst_drawdown_recovery
        FROM clean_fund_master f
        JOIN fund_cagr c ON c.amfi_code = f.amfi_code
        LEFT JOIN fund_sharpe_sortino s ON s.amfi_code = f.amfi_code
        LEFT JOIN (SELECT * FROM fund_alpha_beta) a ON a.amfi_code = f.amfi_code
        LEFT JOIN max_drawdown d ON d.amfi_code = f.amfi_code
    ), ranked AS (
        SELECT *,
            CASE WHEN cagr_3yr IS NULL THEN NULL ELSE 100.0 *
                ((SELECT count(*) FROM base b WHERE b.cagr_3yr < base.cagr_3yr)
                 + ((SELECT count(*) FROM base b WHERE b.cagr_3yr = base.cagr_3yr) + 1) / 2.0)
                / (SELECT count(cagr_3yr) FROM base) END AS s1,
            CASE WHEN sharpe_ratio IS NULL THEN NULL ELSE 100.0 *
                ((SELECT count(*) FROM base b WHERE b.sharpe_ratio < base.sharpe_ratio)
                 + ((SELECT count(*) FROM base b WHERE b.sharpe_ratio = base.sharpe_ratio) + 1) / 2.0)
                / (SELECT count(sharpe_ratio) FROM base) END AS s2,
            CASE WHEN alpha IS NULL THEN NULL ELSE 100.0 *
                ((SELECT count(*) FROM base b WHERE b.alpha < base.alpha)
                 + ((SELECT count(*) FROM base b WHERE b.alpha = base.alpha) + 1) / 2.0)
                / (SELECT count(alpha) FROM base) END AS s3,
            CASE WHEN expense_ratio_pct IS NULL THEN NULL ELSE 100.0 *
                ((SELECT count(*) FROM base b WHERE b.expense_ratio_pct > base.expense_ratio_pct)
                 + ((SELECT count(*) FROM base b WHERE b.expense_ratio_pct = base.expense_ratio_pct) + 1) / 2.0)
                / (SELECT count(expense_ratio_pct) FROM base) END AS s4,
            CASE WHEN max_drawdown IS NULL THEN NULL ELSE 100.0 *
                ((SELECT count(*) FROM base b WHERE b.max_drawdown < base.max_drawdown)
                 + ((SELECT count(*) FROM base b WHERE b.max_drawdown = base.max_drawdown) + 1) / 2.0)
                / (SELECT count(max_drawdown) FROM base) END AS s5
        FROM base
    ), scored AS (
        SELECT *, 0.30 * s1 + 0.25 * s2 + 0.20 * s3 + 0.15 * s4 + 0.10 * s5 AS composite_score FROM ranked
    )
    SELECT row_number() OVER (ORDER BY composite_score DESC NULLS LAST, amfi_code) AS rank_overall,
           amfi_code, scheme_name, fund_house, category, plan, cagr_1yr, cagr_3yr, cagr_5yr_max,
           sharpe_ratio, sortino_ratio, alpha, beta, max_drawdown, expense_ratio_pct, composite_score,
           worst_drawdown_peak, worst_drawdown_trough, worst_drawdown_recovery
    FROM scored
)"""

# Moderate appetite: the two middle risk categories, best reported Sharpe first.
RECOMMEND_FUNDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.sharpe_ratio DESC NULLS LAST, f.amfi_code) AS INTEGER) AS rank,
       f.amfi_code, f.scheme_name, f.risk_category, p.sharpe_ratio
FROM clean_fund_master f JOIN clean_scheme_performance p ON p.amfi_code = f.amfi_code
WHERE f.risk_category IN ('Moderate', 'Moderately High')
ORDER BY p.sharpe_ratio DESC NULLS LAST, f.amfi_code LIMIT 3
"""

# Window of the last three years of NAV, shared by the two statements below.
NAV_WINDOW_SQL = """
nav_window AS (
    SELECT CAST(max(date) - INTERVAL 3 YEAR AS DATE) AS start_date, max(date) AS end_date FROM clean_nav_history
)"""

REBASED_GROWTH_SQL = """
WITH series AS (
    SELECT CAST(n.amfi_code AS VARCHAR) AS series, n.date, n.nav AS value
    FROM clean_nav_history n, nav_window w
    WHERE n.amfi_code IN (SELECT amfi_code FROM fund_scorecard WHERE rank_overall <= 5)
      AND n.date BETWEEN w.start_date AND w.end_date
    UNION ALL
    SELECT b.index_name, b.date, b.close_value FROM clean_benchmark_closes b, nav_window w
    WHERE b.index_name IN ('NIFTY50', 'NIFTY100') AND b.date BETWEEN w.start_date AND w.end_date
)
SELECT series, date, value, 100.0 * value / first_value(value) OVER (PARTITION BY series ORDER BY date) AS rebased
FROM series
"""

TRACKING_ERROR_SQL = """
WITH inside AS (
    SELECT n.amfi_code, n.date,
           n.nav / lag(n.nav) OVER (PARTITION BY n.amfi_code ORDER BY n.date) - 1 AS fund_return
    FROM clean_nav_history n, nav_window w
    WHERE n.amfi_code IN (SELECT amfi_code FROM fund_scorecard WHERE rank_overall <= 5)
      AND n.date BETWEEN w.start_date AND w.end_date
), paired AS (
    SELECT i.amfi_code, i.fund_return - b.index_return AS d
    FROM inside i JOIN benchmark_returns b ON b.date = i.date, nav_window w
    WHERE b.date BETWEEN w.start_date AND w.end_date AND i.fund_return IS NOT NULL AND b.index_return IS NOT NULL
)
SELECT s.amfi_code, s.scheme_name, count(p.d) AS pairs,
       CASE WHEN count(p.d) >= 2 THEN stddev_samp(p.d) * sqrt(252) END AS tracking_error
FROM (SELECT amfi_code, scheme_name FROM fund_scorecard WHERE rank_overall <= 5
      AND amfi_code IN (SELECT amfi_code FROM inside)) s
LEFT JOIN paired p ON p.amfi_code = s.amfi_code
GROUP BY s.amfi_code, s.scheme_name
"""
